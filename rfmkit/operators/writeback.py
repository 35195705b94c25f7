"""Keyed write-back of scores: update only, as a new snapshot.

Parquet files cannot be updated in place, so the updated table is written
to a fresh path in one job (one commit for all score columns) and the caller
switches readers to it. The path being read is never overwritten; a rerun
writes the same rows again to a new path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmkit.session import new_work_path

SCORES = ("r_score", "f_score", "m_score")


def best_scores_per_key(scores: DataFrame, key: str = "account_id",
                        columns: Sequence[str] = SCORES) -> DataFrame:
    """One row per key with the highest new score per column (NULL if all NULL).

    With a repeated key the highest score wins, as when scores are applied in
    ascending order. A partial aggregate collapses a hot key before the shuffle.
    """
    return (scores.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(*[F.max(c).alias(c) for c in columns], F.lit(True).alias("_scored")))


def apply_scores(target: DataFrame, scores: DataFrame, key: str = "account_id",
                 columns: Sequence[str] = SCORES) -> DataFrame:
    """target with ``columns`` replaced by the best new score of its key.

    Rows whose key has no scored row keep their values; keys only in
    ``scores`` are not inserted; every other column is unchanged.
    """
    best = best_scores_per_key(scores, key, columns)
    renamed = best.select(key, "_scored", *[F.col(c).alias(f"_new_{c}") for c in columns])
    joined = target.join(renamed, on=key, how="left")
    out = []
    for name in target.columns:
        if name in columns:
            out.append(F.when(F.col("_scored"), F.col(f"_new_{name}"))
                       .otherwise(F.col(name)).cast("int").alias(name))
        else:
            out.append(F.col(name))
    return joined.select(*out)


def write_snapshot(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new Parquet snapshot; fails if the path exists."""
    df.write.mode("errorifexists").parquet(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Adaptive execution can split a busy key of a join only if neither side ends in an
    aggregate, so aggregated sides are stored first.
    """
    return df.sparkSession.read.schema(df.schema).parquet(
        write_snapshot(df, new_work_path(df.sparkSession, name)))
