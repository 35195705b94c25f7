"""Seeded random-start k-means variants, using Spark MLlib.

These trade the exact optimum for MLlib's KMeans. They fit on the weighted
distinct-value table (``weightCol``), which has exactly the objective of the
row-level fit while moving far fewer rows. Results depend on the seed and,
as with any MLlib k-means, may change with partitioning.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmkit.operators.banding import distinct_weights, to_decimal
from rfmkit.operators.scoring import DIMENSIONS, SCALE, RfmModel, metric_points
from rfmkit.operators.segments import SCORE_COLS, Segmentation, _number, score_cells


def _fit_one(distinct: DataFrame, dim: str, k: int, seed: int) -> list[int]:
    values = distinct.where(F.col("dimension") == dim)
    d = values.count()
    if d == 0:
        raise ValueError(f"cannot fit bands for '{dim}': the metric has no value")
    kk = min(k, d)
    if kk == 1:
        return [int(values.agg(F.max("value")).first()[0])]
    feats = VectorAssembler(inputCols=["x"], outputCol="features").transform(
        values.withColumn("x", F.col("value").cast("double"))
        .withColumn("w", F.col("weight").cast("double")))
    model = KMeans(k=kk, seed=seed, initMode="random", maxIter=100, weightCol="w",
                   featuresCol="features").fit(feats)
    limits = (model.transform(feats).groupBy("prediction")
              .agg(F.max("value").alias("limit")).collect())
    return sorted(int(r["limit"]) for r in limits)


def fit_rfm_random_start(df: DataFrame, k: int = 5, seed: int = 42,
                         dimensions=DIMENSIONS, date_encoding: str = "yyyymmdd") -> RfmModel:
    """Band limits per metric from seeded random-start MLlib k-means."""
    dims = list(dimensions)
    distinct = distinct_weights(metric_points(df, dims, date_encoding)).cache()
    try:
        limits = {}
        for dim in dims:
            units = _fit_one(distinct, dim, k, seed)
            limits[dim] = ([to_decimal(v, SCALE[dim]) for v in units] if SCALE[dim]
                           else units)
    finally:
        distinct.unpersist()
    return RfmModel(limits=limits, date_encoding=date_encoding)


def segment_random_start(scored: DataFrame, k: int = 3, seed: int = 42,
                         cols=SCORE_COLS) -> tuple[DataFrame, Segmentation]:
    """Segments from seeded random-start MLlib k-means on weighted score cells."""
    cells = score_cells(scored, cols)
    n_cells = cells.count()
    if n_cells == 0:
        raise ValueError("no scored account has all three scores")
    feats = VectorAssembler(inputCols=list(cols), outputCol="features").transform(
        cells.withColumn("w", F.col("accounts").cast("double")))
    kk = min(k, n_cells)
    if kk >= 2:
        model = KMeans(k=kk, seed=seed, initMode="random", maxIter=100, weightCol="w",
                       featuresCol="features").fit(feats)
        pred = model.transform(feats).select(*cols, "accounts", "prediction").collect()
        centres = np.array([c for c in model.clusterCenters()])
    else:
        pred = [dict(**{c: r[c] for c in cols}, accounts=r["accounts"], prediction=0)
                for r in cells.collect()]
        centres = np.array([[pred[0][c] for c in cols]], dtype=float)
    ordered = _number(centres)
    rank = {}
    for i, c in enumerate(centres):
        for j, o in enumerate(ordered):
            if np.allclose(c, o) and j not in rank.values():
                rank[i] = j
                break
    x = np.array([[r[c] for c in cols] for r in pred], dtype=float)
    w = np.array([r["accounts"] for r in pred], dtype=float)
    labels = np.array([rank[int(r["prediction"])] for r in pred])
    seg = Segmentation(x.astype(int), w, labels, ordered, float("nan"))
    complete = F.col(cols[0]).isNotNull() & F.col(cols[1]).isNotNull() & F.col(cols[2]).isNotNull()
    return scored.where(complete).withColumn("segment", seg.segment_column(cols)), seg
