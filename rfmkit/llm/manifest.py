"""A Merkle manifest: one root digest for a dataset, and for each row a proof that leads to it.

The rows of a group are leaves, in order. Every ``fanout`` consecutive nodes become one, until one
is left: the group's root. The roots of all groups, in order, are the leaves of one more tree.

Leaves lie in aligned blocks, each hashed by one task. Above the blocks no task holds
a whole level. Instead the blocks exchange digests as in a butterfly network: in round r, ``fanout`` blocks
that differ only in digit r of their number swap the roots of the subtrees they lie in, and
each hashes the parent for itself. After the last round every block has all upper
siblings of its leaves, so nothing is passed down again. Digests are lower-case hex sha256.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmkit.llm.common import saved

#: Nodes that become one.
FANOUT = 2
#: A block holds fanout ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 10
SIBLINGS = "array<struct<before: string, after: string>>"


def digest(text: Column) -> Column:
    """The lower-case hex sha256 of a text."""
    return F.sha2(text, 256)


def row_digest(columns: Sequence[Column | str]) -> Column:
    """The digest of a row: each value as its UTF-8 length, a colon and its text, or a dash if it is null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)))


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf digest and its proof lead to; it is the dataset's root only if the row is unchanged."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, siblings: digest(F.concat(siblings.before, node, siblings.after)))


def numbered(leaves: DataFrame, name: str) -> DataFrame:
    """Add ``number``, the leaf's place in its group, from 0, and ``leaves``, the group's size.

    The table is sorted into ranges and numbered within them, so a group may be of any size.
    """
    order = ["group", "order", "leaf", "row"]
    rows = saved(leaves.withColumn("row", F.monotonically_increasing_id()), f"{name}-leaves")
    ranges = saved(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), f"{name}-ranges")
    counts = ranges.groupBy("group", "range").agg(F.count("*").alias("count"))
    group = Window.partitionBy("group")
    before = counts.select("group", "range", F.sum("count").over(group).alias("leaves"),
                           (F.sum("count").over(group.orderBy("range")) - F.col("count")).alias("before"))
    place = F.row_number().over(Window.partitionBy("group", "range").orderBy(*order[1:]))
    return ranges.withColumn("place", place).join(before, ["group", "range"]).withColumn(
        "number", F.col("before") + F.col("place") - 1).drop("row", "range", "before", "place")


def levels(count: Column, fanout: int) -> Column:
    """How often ``count`` nodes are joined until one is left."""
    found = F.lit(0)
    power = 1
    for _ in range(63):
        if power >= 1 << 62:
            break
        found = found + (count > power).cast("int")
        power *= fanout
    return found


def hashed_blocks(leaves: DataFrame, fanout: int, block_levels: int) -> DataFrame:
    """Each leaf with the root of its block and the siblings on the way there."""

    def climb(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("number")
        nodes = rows.column("leaf").to_pylist()
        size, sides = len(nodes), []
        for _ in range(min(rows.column("levels")[0].as_py(), block_levels)):
            runs = [nodes[k:k + fanout] for k in range(0, len(nodes), fanout)]
            sides.append(([("".join(run[:k])) for run in runs for k in range(len(run))],
                          [("".join(run[k + 1:])) for run in runs for k in range(len(run))]))
            nodes = [sha256("".join(run).encode()).hexdigest() for run in runs]
        starts = np.cumsum([0, *(len(before) for before, _ in sides)])[:-1]
        own = np.arange(size)[:, None] // fanout ** np.arange(len(sides)) + starts
        flat = pa.array(own.astype(np.int64).ravel())
        siblings = pa.StructArray.from_arrays(
            [pa.array([x for side in sides for x in side[k]], pa.string()).take(flat) for k in (0, 1)], names=["before", "after"])
        proof = pa.ListArray.from_arrays(pa.array((np.arange(size + 1) * len(sides)).astype(np.int32)), siblings)
        return rows.append_column("top", pa.array([nodes[0]] * size, pa.string())).append_column("proof", proof)

    placed = leaves.withColumn("levels", levels(F.col("leaves"), fanout)).withColumn(
        "block", F.floor(F.col("number") / F.lit(fanout ** block_levels)).cast("long"))
    names = placed.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.schema)
    return placed.groupBy("group", "block").applyInArrow(climb, f"{schema}, top string, proof {SIBLINGS}").select(*names, "top", "proof")


def exchanged(blocks: DataFrame, fanout: int, block_levels: int) -> DataFrame:
    """Each block with its group's root and all siblings above the block: group, block, root and upper.

    Numbers past a group's last block are filled with empty blocks, which take part in the exchange
    only to hand on what they learn. In the order of rounds, each is one shuffle of groups of ``fanout`` rows.
    """
    rounds = F.greatest(F.col("levels") - block_levels, F.lit(0))
    blocks = blocks.withColumn("rounds", rounds)
    most = blocks.agg(F.max("rounds")).first()[0] or 0
    last = F.col("block") == F.floor((F.col("leaves") - 1) / F.lit(fanout ** block_levels)).cast("long")
    end = F.pow(F.lit(fanout), F.col("rounds")).cast("long") - 1
    places = F.when(last, F.sequence("block", end)).otherwise(F.array("block"))
    state = blocks.select("group", "rounds", "block", "top", F.explode(places).alias("place")).select(
        "group", "rounds", F.col("place").alias("block"), F.when(F.col("place") == F.col("block"), F.col("top")).alias("root"),
        F.array().cast(SIBLINGS).alias("upper"))
    for step in range(most):
        width = fanout ** step
        swapping = Window.partitionBy("group", F.expr(f"block div {width * fanout}"), F.expr(f"block % {width}"))
        state = state.withColumn("met", F.collect_list(F.struct("block", "root")).over(swapping))

        def joined(side, state=state):
            met = F.array_sort(F.filter("met", lambda x: side(x.block) & x.root.isNotNull()))
            return F.array_join(F.transform(met, lambda x: x.root), "")

        before, after = joined(lambda block: block < F.col("block")), joined(lambda block: block > F.col("block"))
        taking_part = F.col("rounds") > step
        state = state.withColumns({"before": before, "after": after}).withColumn(
            "all", F.concat("before", F.coalesce("root", F.lit("")), "after")).select(
            "group", "rounds", "block",
            F.when(~taking_part, F.col("root")).when(F.col("all") != "", digest(F.col("all"))).alias("root"),
            F.when(taking_part, F.concat("upper", F.array(F.struct("before", "after")))).otherwise(F.col("upper")).alias("upper"))
    return state.select("group", "block", "root", "upper")


def trees(leaves: DataFrame, name: str, fanout: int = FANOUT, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The root of each group and, for each leaf, the proof that leads there.

    ``leaves`` has group (never null), order, leaf (digest) and any other columns but row, range, count,
    before, place, number, leaves, levels, block, top, proof, root and upper. Leaves of equal order
    are taken by digest. Returns its columns with root and proof, an array with one item for each
    level: what stands before and after the node among those hashed with it.
    """
    names = leaves.columns
    placed = saved(hashed_blocks(numbered(leaves, name), fanout, block_levels), f"{name}-blocks")
    blocks = placed.groupBy("group", "block").agg(*(F.first(x).alias(x) for x in ("levels", "leaves", "top")))
    upper = saved(exchanged(saved(blocks, f"{name}-tops"), fanout, block_levels), f"{name}-upper")
    return placed.join(upper, ["group", "block"]).select(*names, "root", F.concat("proof", "upper").alias("proof"))


def manifest(docs: DataFrame, columns: Sequence[str], group: str = "lang", order: str = "doc_id",
             keep: Sequence[str] = (), fanout: int = FANOUT, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Leaf, group root, root and proof of every row.

    A row's leaf covers the values of ``columns``. Rows with equal ``group`` form a tree, ordered by
    ``order``; the groups' roots form the top tree, ordered by group. Nulls come first in both orders.
    Rows of equal order are taken by leaf, and repeated rows are leaves of their own. An empty
    table has an empty manifest. Returns ``order``, the columns of ``keep``, leaf, subroot, root and
    proof; ``folded`` leads from a row's digest and proof to the root.
    """
    # One column holds what is kept, so its names may be those used here.
    rows = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("group"), F.col(order).alias("order"),
        row_digest(list(columns)).alias("leaf"), F.struct(F.col(order), *keep).alias("kept"))
    groups = saved(trees(rows, "manifest", fanout, block_levels), "manifest-groups")
    roots = groups.groupBy("group").agg(F.first("root").alias("leaf"))
    top = trees(roots.select(F.lit("").alias("group"), F.col("group").alias("order"), "leaf"), "manifest-top", fanout, block_levels)
    top = top.select(F.col("order").alias("group"), F.col("root").alias("top_root"), F.col("proof").alias("top_proof"))
    return groups.join(top, "group").select(
        "kept.*", "leaf", F.col("root").alias("subroot"), F.col("top_root").alias("root"), F.concat("proof", "top_proof").alias("proof"))


def proof_digest(proof: Column | str) -> Column:
    """One digest over all siblings of a proof, from the leaf's level up."""
    return digest(F.array_join(F.transform(proof, lambda siblings: F.concat(siblings.before, siblings.after)), ""))
