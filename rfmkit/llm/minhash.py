"""Group documents that share most of their word shingles.

Each document gets a signature: the smallest hashes of its shingles under a number of hash
functions, of which 16 bits each are kept. Two documents differ in about as many places of their
signatures as they differ in shingles. All pairs of signatures that differ in at
most ``radius`` places are found by a join on several indexes: a signature is cut into chunks, and by
the pigeonhole principle one chunk of a close pair has no more than its share of the differences.
So every way of leaving out that many places of a chunk makes a key, and a close pair meets
under one of them. Families of documents connected by such pairs are then compared
exactly, on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmkit.llm.anchors import whole_groups, with_key
from rfmkit.llm.common import Words, kind_of, mixed, run_hashes, saved, slices
from rfmkit.llm.components import components
from rfmkit.llm.simhash import smallest_reached
from rfmkit.session import table_path

SHINGLE_WORDS = 4
#: Least share of common shingles of linked documents, in hundredths.
SIMILARITY = 80
PLACES = 32
CHUNKS = 8
#: Two documents at the least similarity differ in more places only once in some 7,000 cases.
RADIUS = 15
TILE = 256
TEXT_AT_A_TIME = 2_000_000
#: Signatures that one task compares at a time; a larger group is compared in parts, each two of them in a task of their own.
LARGEST_GROUP = 30_000
#: The same for full shingle sets, in shingles.
LARGEST_FAMILY = 4_000_000


class ShingleSets:
    """The distinct shingles of a few documents: hashes[first[i]:first[i + 1]], ascending, are those of document i."""

    def __init__(self, texts: pa.Array, shingle: int):
        words = Words(texts, lower=True)
        count = np.diff(words.first)
        runs = np.where(count > 0, np.maximum(1, count - shingle + 1), 0)
        doc = np.repeat(np.arange(len(count)), runs)
        start = words.first[doc] + np.arange(len(doc)) - (np.cumsum(runs) - runs)[doc]
        hashes = run_hashes(words.hashes, start, np.minimum(start + shingle, words.first[doc + 1]))
        order = np.lexsort((hashes, doc))
        doc, hashes = doc[order], hashes[order]
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
        self.hashes, self.doc = hashes[new], doc[new]
        self.first = np.searchsorted(self.doc, np.arange(len(count) + 1))


def signatures(sets: ShingleSets, places: int) -> np.ndarray:
    """One row of ``places`` 16-bit numbers for each document that has shingles."""
    starts = sets.first[:-1][np.diff(sets.first) > 0]
    factors = mixed(np.arange(1, places + 1, dtype=np.uint64)) | np.uint64(1)
    least = [np.minimum.reduceat(sets.hashes * factor, starts) for factor in factors] if len(starts) else []
    return (mixed(np.array(least, np.uint64).reshape(places, len(starts)).T) >> np.uint64(48)).astype("<u2")


def signed(docs: DataFrame, shingle: int = SHINGLE_WORDS, places: int = PLACES) -> DataFrame:
    """doc_id, key, n_shingles, and a hash of the shingle set and the signature, both null for an empty set."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", TEXT_AT_A_TIME):
                sets = ShingleSets(rows.column("text"), shingle)
                size = np.diff(sets.first)
                index = pa.array(np.cumsum(size > 0) - 1, mask=size == 0)
                whole = run_hashes(sets.hashes, sets.first[:-1], sets.first[1:]).view(np.int64)
                packed = pa.array([row.tobytes() for row in signatures(sets, places)], pa.binary()).take(index)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("key"), pa.array(size.astype(np.int64)), pa.array(whole, mask=size == 0), packed],
                    names=["doc_id", "key", "n_shingles", "node", "signature"])

    return with_key(docs).mapInArrow(found, f"doc_id {kind_of(docs, 'doc_id')}, key long, n_shingles long, node long, signature binary")


def chunk_keys(places: int, chunks: int, radius: int) -> list[Column]:
    """Keys of which two signatures that differ in at most ``radius`` places share at least one.

    One chunk has at most radius // chunks differing places; each key leaves out so many.
    """
    allowed, keys = radius // chunks, []
    edges = [places * k // chunks for k in range(chunks + 1)]
    for a, b in zip(edges, edges[1:]):
        if b - a <= allowed:
            raise ValueError("the chunks are too short for this radius; use fewer or a longer signature")
        for left in combinations(range(a, b), b - a - allowed):
            keys.append(F.xxhash64(F.lit(len(keys)), *(F.substring("signature", 2 * place + 1, 2) for place in left)))
    return keys


def in_parts(rows: DataFrame, group: str, size: Column, most: int) -> DataFrame:
    """Add ``task``: all rows of a group meet in one, or each two parts of a group that is larger than ``most``.

    ``rows`` needs a column node, by which a group is cut.
    """
    # Stored, so that Spark knows how few they are before it decides how to join.
    large = saved(rows.groupBy(group).agg(F.sum(size).alias("size")).filter(F.col("size") > most).select(
        group, F.ceil(F.col("size") * 2 / most).cast("int").alias("parts")), "large-groups")
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    other = F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1)))
    split = rows.join(large, group, "left").select("*", other.alias("other"))
    task = F.when(F.col("parts").isNull(), F.xxhash64(group)).otherwise(F.xxhash64(group, F.least(own, "other"), F.greatest(own, "other")))
    return split.withColumn("task", task).drop("parts", "other")


def linked(size: int, close) -> np.ndarray:
    """For each of ``size`` items the smallest one it is connected to; ``close(i, j)`` compares the tiles that start there."""
    label = np.arange(size)
    for i in range(0, size, TILE):
        for j in range(i, size, TILE):
            a, b = np.nonzero(close(i, j))
            apart = label[i + a] != label[j + b]
            if apart.any():
                label = smallest_reached(size, np.concatenate([np.arange(size), i + a[apart]]), np.concatenate([label, j + b[apart]]))
    return label


def links(rows: pa.Table, first: np.ndarray) -> pa.RecordBatch:
    """The node of each row with that of the row it is linked to."""
    node, own = rows.column("node").to_numpy(), first != np.arange(len(first))
    return pa.RecordBatch.from_arrays([pa.array(node[own]), pa.array(node[first[own]])], names=["a", "b"])


def bounds(values: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of equal values that has more than one."""
    edges = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]])) if len(values) else np.zeros(1, np.int64)
    long = np.flatnonzero(np.diff(edges) > 1)
    return list(zip(edges[long].tolist(), edges[long + 1].tolist()))


def close_signatures(distinct: DataFrame, places: int = PLACES, chunks: int = CHUNKS, radius: int = RADIUS) -> DataFrame:
    """Links that connect all signatures with at most ``radius`` differing places, though not every such pair."""
    keyed = distinct.select("node", "signature", F.explode(F.array(*chunk_keys(places, chunks, radius))).alias("chunk"))

    def compare(rows: pa.Table) -> pa.RecordBatch:
        # The low halves of the numbers tell most of them apart, so this keeps every close pair and few others.
        low = np.frombuffer(b"".join(rows.column("half").to_pylist()), np.uint8).reshape(-1, places)
        first = np.arange(len(low))
        for start, end in bounds(rows.column("task").to_numpy()):
            own = low[start:end]
            first[start:end] = start + linked(end - start, lambda i, j, own=own: (
                own[i:i + TILE, None] != own[None, j:j + TILE]).sum(axis=2, dtype=np.uint8) <= radius)
        return links(rows, first)

    halves = F.concat(*(F.substring("signature", 2 * k + 1, 1) for k in range(places)))
    return in_parts(keyed, "chunk", F.lit(1), LARGEST_GROUP).select("task", "node", halves.alias("half")).repartition(
        "task").sortWithinPartitions("task").mapInArrow(whole_groups(compare, "task"), "a long, b long").distinct()


def shared_shingles(sets: ShingleSets, i: int, j: int) -> np.ndarray:
    """How many shingles each document of the tile at i has in common with each of the tile at j."""
    size = len(sets.first) - 1
    a, b = (slice(sets.first[k], sets.first[min(k + TILE, size)]) for k in (i, j))
    both = np.intersect1d(sets.hashes[a], sets.hashes[b]) if i != j else np.unique(sets.hashes[a])
    total = np.zeros((min(TILE, size - i), min(TILE, size - j)), np.int64)
    step = 1 << 14
    for start in range(0, len(both), step):
        some, sides = both[start:start + step], []
        for part, offset in ((a, i), (b, j)):
            at = np.minimum(np.searchsorted(some, sets.hashes[part]), len(some) - 1)
            there = some[at] == sets.hashes[part]
            side = np.zeros((min(TILE, size - offset), len(some)), np.float32)
            side[sets.doc[part][there] - offset, at[there]] = 1
            sides.append(side)
        total += (sides[0] @ sides[1].T).astype(np.int64)
    return total


def confirmed(members: DataFrame, shingle: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Links that connect all members of a family whose full shingle sets are similar enough.

    ``members`` has task, node and text, the latter one of those with this set.
    """

    def compare(rows: pa.Table) -> pa.RecordBatch:
        first = np.arange(rows.num_rows)
        for start, end in bounds(rows.column("task").to_numpy()):
            sets = ShingleSets(rows.column("text").slice(start, end - start).combine_chunks(), shingle)
            size = np.diff(sets.first)

            def similar(i: int, j: int, sets=sets, size=size) -> np.ndarray:
                common = shared_shingles(sets, i, j)
                return 100 * common >= similarity * (size[i:i + TILE, None] + size[None, j:j + TILE] - common)

            first[start:end] = start + linked(end - start, similar)
        return links(rows, first)

    return members.select("task", "node", "text").repartition("task").sortWithinPartitions("task").mapInArrow(
        whole_groups(compare, "task", 2_000), "a long, b long").distinct()


def near_copies(docs: DataFrame, shingle: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Size of the shingle set and group of each document.

    Words are runs of anything but white space, A-Z in lower case. A text of fewer than ``shingle``
    words is one shingle; a null or wordless one has none and is linked with nothing. Documents
    are linked if they share at least ``similarity`` hundredths of all their shingles, and links
    chain. ``docs`` needs doc_id and text; other columns are ignored. Returns one row per
    input row, repeated rows included: doc_id, key (a hash of doc_id and text), n_shingles, component_id,
    the smallest doc_id of the group (null only if none has one), and keeper, the key of the document to keep.
    """
    found = saved(signed(docs, shingle), "signatures")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "key"))
    distinct = saved(found.filter("node is not null").groupBy("node").agg(
        first.alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")), "shingle-sets")
    families = components(close_signatures(distinct))
    members = saved(distinct.join(families, "node").select(
        F.col("component").alias("family"), "node", "n_shingles", F.col("first.key").alias("key")), "families")
    members = in_parts(members, "family", F.col("n_shingles"), LARGEST_FAMILY)
    texts = with_key(docs).select("key", "text").join(members, "key").dropDuplicates(["node", "task"])
    groups = components(confirmed(texts, shingle, similarity))
    member = distinct.join(groups, "node", "left").select("node", "first", F.coalesce("component", "node").alias("component"))
    firsts = member.groupBy("component").agg(F.min("first").alias("first"))
    # Stored before the join, so that Spark can split the set of a text with very many copies.
    group = saved(member.drop("first").join(firsts, "component").select(
        "node", F.col("first.doc_id").alias("component_id"), F.col("first.key").alias("keeper")), "similar-groups")
    alone = F.col("n_shingles") == 0
    return found.join(group, "node", "left").select(
        "doc_id", "key", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.when(alone, F.col("key")).otherwise(F.col("keeper")).alias("keeper"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their groups of near copies, of which the smallest doc_id is kept."""
    found = near_copies(spark.read.parquet(table_path(tables_dir, "documents")))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
