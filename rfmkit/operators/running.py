"""Running totals over orders too long for one task to sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmkit.operators.writeback import stored


def with_running_totals(rows: DataFrame, order: str, sums: Sequence[str], group: Sequence[str] = (), descending: bool = False) -> DataFrame:
    """Add, for each column x of ``sums``, ``running_x`` (its sum over the group's rows up to this one) and ``total_x``.

    The rows are cut into ranges of (group, order). Each range is summed on its own and starts from the
    totals of the group's earlier ranges, of which there are at most as many as shuffle partitions, so
    one group may hold any share of the rows. No two rows of a group may be equal in ``order``: add
    up equal ones first. Sums of no rows don't arise; null values count as nothing.
    """
    by = F.desc(order) if descending else F.asc(order)
    ranges = stored(rows.repartitionByRange(*map(F.asc, group), by).withColumn("_range", F.spark_partition_id()), "ranges")
    all_ranges = Window.partitionBy(*group)
    earlier = all_ranges.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy(*group, "_range").agg(*[F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in sums]).select(
        *[F.col(c).alias(f"_in_{c}") for c in (*group, "_range")],
        *[F.coalesce(F.sum(x).over(earlier), F.lit(0)).alias(f"_before_{x}") for x in sums], *[F.sum(x).over(all_ranges).alias(f"total_{x}") for x in sums])
    same = [F.col(c).eqNullSafe(F.col(f"_in_{c}")) for c in (*group, "_range")]
    so_far = Window.partitionBy(*group, "_range").orderBy(by).rowsBetween(Window.unboundedPreceding, 0)
    running = [(F.col(f"_before_{x}") + F.coalesce(F.sum(x).over(so_far), F.lit(0))).alias(f"running_{x}") for x in sums]
    return ranges.join(starts, same).select(*rows.columns, *running, *[f"total_{x}" for x in sums])
