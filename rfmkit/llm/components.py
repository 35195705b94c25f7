"""Connected components of a table of links, found by Spark alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmkit.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns node and component.

    ``links`` has two columns of one orderable type; direction and repeats don't matter. In each
    round every node's larger neighbours are linked to its smallest one, then its smaller
    neighbours are, until each component is a star around its smallest node. Rounds grow
    with the logarithm of the longest path.
    """
    a, b = (F.col(name) for name in links.columns)
    edges = saved(links.filter(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    before = None
    while before != (now := tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())):
        before = now
        both = edges.select("high", "low").union(edges.select("low", "high")).toDF("node", "other")
        least = saved(both.groupBy("node").agg(F.least("node", F.min("other")).alias("least")), "least-neighbours")
        large = saved(both.filter("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
                      .distinct(), "links")
        least = saved(large.groupBy("high").agg(F.min("low").alias("least")), "least-neighbours")
        small = large.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = saved(small.filter("high > low").union(least.select("high", F.col("least").alias("low"))).distinct(), "links")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low")).distinct()
