"""Exact least-squares bands for many groups of rows at once, such as one per month.

Every group goes through the same search as a single metric (``rfmkit.operators.banding``), but the
searches run inside Spark tasks, one per group, and their progress lies in a table. Each level
is one job for all groups that are still open, so the number of jobs does not grow with that of groups
and the driver only learns how many are left.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmkit.operators.banding import Metric, distinct_weights, sum_bins, summarized, to_bin
from rfmkit.operators.writeback import stored

#: Bands of a group, unless another number is asked for.
BANDS = 5
#: Groups whose open segments, some 30 kB each, are sent to every worker; more are joined instead.
GROUPS_TO_SEND = 1_000


def _progress(metric: Metric, settled: bool) -> dict:
    """One row of the table of searches."""
    fit = next(iter(metric.fits.values())) if settled else None
    return {"dimension": metric.dim, "search": None if settled else pickle.dumps(metric),
            "starts": None if settled else [s.start for s in metric.segments],
            "widths": None if settled else [s.width for s in metric.segments],
            "top": None if settled else metric.top, "widest": 0 if settled else metric.widest,
            "limits": fit.limits if settled else None}


def fit_groups(points: DataFrame, k: int = BANDS) -> DataFrame:
    """The ascending band limits of each group: dimension and limits.

    ``points`` is as in ``fit_bands``, with a group in place of each dimension. A group without
    values has no row; with fewer than k distinct values it has as many bands as those.
    """
    return fit_counted_groups(distinct_weights(points), k)


def fit_counted_groups(distinct: DataFrame, k: int = BANDS) -> DataFrame:
    """As ``fit_groups``, from the distinct values of each group: dimension, value and weight (its rows)."""
    distinct = stored(distinct, "group_values")
    kind, name = (distinct.schema[c].dataType.simpleString() for c in ("value", "dimension"))
    schema = (f"dimension {name}, search binary, starts array<{kind}>, widths array<{kind}>, top {kind}, "
              f"widest {kind}, limits array<{kind}>")
    summary = stored(summarized(distinct), "group_ranges")
    most_rows = summary.agg(F.max("rows")).first()[0] or 0

    def frame(rows: list[dict]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["dimension", "search", "starts", "widths", "top", "widest", "limits"], dtype=object)

    def begin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield frame([_progress(Metric(row["dimension"], row, [k]), False) for row in batch.to_dict("records")])

    searches = stored(summary.repartition("dimension").mapInPandas(begin, schema), "band_searches")
    done = []
    while True:
        done.append(searches.where("limits IS NOT NULL").select("dimension", "limits"))
        searches = searches.where("limits IS NULL")
        left, longest, widest = searches.agg(F.count("*"), F.max(F.size("starts")), F.max("widest")).first()
        if not left:
            break
        asked = searches.select("dimension", "starts", "widths", "top")
        rows = distinct.join(F.broadcast(asked) if left <= GROUPS_TO_SEND else asked, "dimension").where(
            "value BETWEEN starts[0] AND top").withColumn("place", F.lit(0))
        bins, factors = sum_bins(rows, ["dimension"], (longest - 1).bit_length(), int(widest), most_rows)

        def search(batches: Iterator[pd.DataFrame], factors=factors) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = []
                for group in batch.to_dict("records"):
                    metric = pickle.loads(group["search"])
                    finer = [to_bin(row, metric.segments[row["place"]], metric.origin, factors)
                             for row in group["bins"] if metric.segments[row["place"]].width]
                    found.append(_progress(metric, metric.take(finer)))
                yield frame(found)

        # A group has at most a few thousand bins, whatever its size.
        gathered = bins.groupBy("dimension").agg(F.collect_list(F.struct(*bins.columns[1:])).alias("bins"))
        searches = stored(gathered.join(searches.select("dimension", "search"), "dimension").repartition(
            "dimension").mapInPandas(search, schema), "band_searches")
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out
