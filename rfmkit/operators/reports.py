"""Reports over scored accounts: counts, ranges, previews and normalisation.

All of them are single aggregations or projections over the scored rows.
The per-dimension reports unpivot the three metrics with ``inline`` so one
scan and one shuffle serve all three dimensions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIMENSION_COLUMNS = (
    ("recency", "date_key", "r_score"),
    ("frequency", "num_tickets", "f_score"),
    ("monetary", "amount", "m_score"),
)


def long_scores(scored: DataFrame, value_type: str = "decimal(28,2)") -> DataFrame:
    """(account_id, dimension, value, score): one row per row and dimension."""
    pairs = F.array(*[
        F.struct(F.lit(dim).alias("dimension"), F.col(value).cast(value_type).alias("value"),
                 F.col(score).cast("int").alias("score"))
        for dim, value, score in DIMENSION_COLUMNS])
    return scored.select("account_id", F.inline(pairs))


def score_distribution(scored: DataFrame) -> DataFrame:
    """Rows per (dimension, score); NULL scores are not counted."""
    return (long_scores(scored).where(F.col("score").isNotNull())
            .groupBy("dimension", "score")
            .agg(F.count(F.lit(1)).alias("accounts")))


def distribution_wide(scored: DataFrame, n_scores: int = 5) -> DataFrame:
    """One row per dimension with score_1..score_n counts, 0 where absent."""
    counts = score_distribution(scored)
    wide = (counts.groupBy("dimension")
            .agg(*[F.sum(F.when(F.col("score") == i, F.col("accounts"))).alias(f"score_{i}")
                   for i in range(1, n_scores + 1)]))
    dims = scored.sparkSession.createDataFrame(
        [(d,) for d, _v, _s in DIMENSION_COLUMNS], "dimension string")
    return (dims.join(wide, "dimension", "left")
            .select("dimension", *[F.coalesce(F.col(f"score_{i}"), F.lit(0)).cast("long")
                                   .alias(f"score_{i}") for i in range(1, n_scores + 1)]))


def score_ranges(scored: DataFrame, value: str, score: str) -> DataFrame:
    """(score, accounts, lowest, highest) per score that occurs."""
    return (scored.where(F.col(value).isNotNull() & F.col(score).isNotNull())
            .groupBy(score)
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.min(value).alias("lowest"), F.max(value).alias("highest")))


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, SQL type, row count, column count.

    The row count is one aggregate (Parquet answers it from file metadata);
    the rest comes from the schema.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    total = df.count()
    return spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString(), total, len(fields))
         for i, f in enumerate(fields)],
        "position int, column_name string, data_type string, row_count bigint, "
        "column_count int")


def lowest_per_dimension(scored: DataFrame, n: int = 5) -> DataFrame:
    """The n rows with the lowest value per dimension, ties by account_id.

    Each dimension is a top-k (``orderBy().limit()`` becomes a
    TakeOrderedAndProject, so only n rows per partition move); the ranks are
    numbered over the at most 3n rows that remain.
    """
    parts = []
    for dim, value, _score in DIMENSION_COLUMNS:
        parts.append(scored.where(F.col(value).isNotNull())
                     .select(F.lit(dim).alias("dimension"), "account_id",
                             F.col(value).cast("decimal(28,2)").alias("value"))
                     .orderBy("value", "account_id").limit(n))
    top = parts[0]
    for p in parts[1:]:
        top = top.unionByName(p)
    w = Window.partitionBy("dimension").orderBy("value", "account_id")
    return top.select("dimension", F.row_number().over(w).cast("int").alias("rank"),
                      "account_id", "value")


def minmax_normalize(df: DataFrame, columns: Sequence[str], key: str = "account_id") -> DataFrame:
    """(x - min) / (max - min) per column as a double; NULL when max = min.

    One global aggregate gives the bounds, which then enter the projection as
    literals: no join and no second shuffle.
    """
    stats = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in columns],
                   *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in columns]).first()
    out = [F.col(key)]
    for c in columns:
        lo, hi = stats[f"lo_{c}"], stats[f"hi_{c}"]
        x = F.col(c).cast("double")
        if lo is None or hi is None or not hi > lo:
            out.append(F.lit(None).cast("double").alias(f"{c}_norm"))
        else:
            out.append(((x - F.lit(lo)) / F.lit(hi - lo)).cast("double").alias(f"{c}_norm"))
    return df.select(*out)


def score_changes(stored: DataFrame, scored: DataFrame) -> DataFrame:
    """Rows per (dimension, old score, new score); NULL is a value of its own.

    ``scored`` must carry the stored scores as old_r_score, old_f_score and
    old_m_score next to the new ones, so no join is needed.
    """
    pairs = F.array(*[
        F.struct(F.lit(dim).alias("dimension"), F.col(f"old_{score}").cast("int").alias("old_score"),
                 F.col(score).cast("int").alias("new_score"))
        for dim, _value, score in DIMENSION_COLUMNS])
    return (scored.select(F.inline(pairs))
            .groupBy("dimension", "old_score", "new_score")
            .agg(F.count(F.lit(1)).alias("accounts")))
