"""JDBC source and keyed score write-back for a database copy of account_totals.

Reading is a partitioned ``spark.read.jdbc`` so executors fetch disjoint key
ranges in parallel. Writing never issues one statement per row: executors
write the best new score per key into a staging table (a batched insert),
then the driver runs one set-based UPDATE in a single transaction. A
failure rolls back, leaving the target unchanged. Connection details and
credentials always come from the caller.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rfmkit.operators.writeback import SCORES, best_scores_per_key
from rfmkit.sources.tables import ACCOUNT_TOTALS_COLUMNS, bind_columns


def read_accounts_jdbc(spark: SparkSession, url: str, table: str,
                       properties: Mapping[str, str], lower: int, upper: int,
                       num_partitions: int, key: str = "account_id",
                       columns: Mapping[str, str] = ACCOUNT_TOTALS_COLUMNS) -> DataFrame:
    """The four summary roles of a database table, read in key ranges."""
    df = spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                         numPartitions=num_partitions, properties=dict(properties))
    return bind_columns(df, columns, table=table)


def _quote(name: str) -> str:
    if not name.replace("_", "").isalnum():
        raise ValueError(f"unsafe identifier {name!r}")
    return f'"{name}"'


def update_statement(target: str, staging: str, key: str, columns: Sequence[str]) -> str:
    """One set-based, update-only statement: matched keys get the staged scores."""
    t, s, k = _quote(target), _quote(staging), _quote(key)
    sets = ", ".join(f"{_quote(c)} = (SELECT s.{_quote(c)} FROM {s} s WHERE s.{k} = {t}.{k})"
                     for c in columns)
    return f"UPDATE {t} SET {sets} WHERE EXISTS (SELECT 1 FROM {s} s WHERE s.{k} = {t}.{k})"


def write_scores_jdbc(scores: DataFrame, url: str, target: str, staging: str,
                      properties: Mapping[str, str], key: str = "account_id",
                      columns: Sequence[str] = SCORES) -> int:
    """Stage the best score per key, then update the target in one transaction.

    Returns the number of target rows updated. Keys only in ``scores`` are not
    inserted and no row is removed.
    """
    best = best_scores_per_key(scores, key, columns).drop("_scored")
    best.write.jdbc(url, staging, mode="overwrite", properties=dict(properties))
    spark = scores.sparkSession
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for name, value in properties.items():
        if name != "driver":
            props.setProperty(name, value)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            updated = stmt.executeUpdate(update_statement(target, staging, key, columns))
            stmt.executeUpdate(f"DROP TABLE {_quote(staging)}")
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()
    return int(updated)
