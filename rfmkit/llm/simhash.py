"""Group documents whose SimHash fingerprints differ in few bits.

Fingerprints within the radius agree on some blocks of their bits, so only those that
do meet in a group. A group is sorted by the number of set bits and compared exactly,
tile by tile; tiles whose numbers differ by more than the radius are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmkit.llm.anchors import whole_groups
from rfmkit.llm.common import kind_of, saved, slices
from rfmkit.llm.components import components
from rfmkit.session import table_path

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
TILE = 512
#: Fingerprints that meet in a group on average, at most; more bits must agree in larger tables.
GROUP = 2_000
#: A larger group is compared in parts, each two of them in a task of their own.
LARGEST_GROUP = 30_000


def fingerprint(words: list[bytes], shingle: int) -> int:
    """The bits that are set in over half of the hashes of all runs of ``shingle`` words."""
    if not words:
        return 0
    text = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.append(0, ends[:-1])
    runs = max(1, len(words) - shingle + 1)
    pieces = map(text.__getitem__, map(slice, starts[:runs].tolist(), (ends[-runs:] - 1).tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(SEED)), np.uint64, runs)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > runs, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, a key of doc_id and text, and the fingerprint (as a signed number) of each row of ``docs``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", 2_000_000):
                found = [fingerprint((x or b"").lower().split(), shingle) for x in rows.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("key"), pa.array(np.array(found, np.uint64).view(np.int64))],
                    names=["doc_id", "key", "fingerprint"])

    text = F.col("text").cast("binary")
    return docs.select("doc_id", F.xxhash64("doc_id", text).alias("key"), text.alias("text")).mapInArrow(
        hashed, f"doc_id {kind_of(docs, 'doc_id')}, key long, fingerprint long")


def block_masks(count: int, radius: int) -> list[int]:
    """Masks of which any two fingerprints within the radius agree on at least one.

    With ``radius`` more blocks than must agree, some choice of blocks is free of
    differing bits. More and smaller blocks make larger masks, hence smaller groups.
    """
    for blocks in range(radius + 1, 65):
        agreeing = blocks - radius
        edges = [64 * k // blocks for k in range(blocks + 1)]
        bits = [sum(1 << b for b in range(edges[k], edges[k + 1])) for k in range(blocks)]
        if count <= GROUP << (64 * agreeing // blocks) or blocks == 64:
            return [sum(chosen) for chosen in combinations(bits, agreeing)]
    raise ValueError("the radius must be below 64")


def smallest_reached(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` items the smallest item that the links a-b connect it to."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (a, b):
            np.minimum.at(new, side, least)
            np.minimum.at(new, label[side], least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near(values: np.ndarray, ones: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint of a group sorted by set bits, the first one that it is linked to, perhaps by others."""
    a, b = [], []
    for i in range(0, len(values), TILE):
        left = values[i:i + TILE]
        top = ones[i:i + TILE][-1]
        for j in range(i, len(values), TILE):
            if ones[j] - top > radius:
                break
            close = np.bitwise_count(left[:, None] ^ values[None, j:j + TILE]) <= radius
            x, y = np.nonzero(np.triu(close, 1) if i == j else close)
            if len(x) > 4 * TILE:  # keep what connects them, not every pair
                label = smallest_reached(2 * TILE, x, y if i == j else y + TILE)
                x = np.flatnonzero(label != np.arange(2 * TILE))
                item = lambda k: np.where(k < TILE, i + k, j + k - TILE)
                a.append(item(x))
                b.append(item(label[x]))
            else:
                a.append(i + x)
                b.append(j + y)
    return smallest_reached(len(values), np.concatenate(a), np.concatenate(b))


def close_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links that connect all fingerprints within ``radius`` bits of each other, though not every such pair."""
    masks = block_masks(distinct.count(), radius)
    keyed = distinct.select("fingerprint", F.explode(F.array(*(
        F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(mask - (mask >> 63 << 64)))) for k, mask in enumerate(masks)))).alias("block"))
    large = keyed.groupBy("block").count().filter(F.col("count") > LARGEST_GROUP).select(
        "block", F.ceil(F.col("count") * 2 / LARGEST_GROUP).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    other = F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1)))
    split = keyed.join(large, "block", "left").select("fingerprint", "block", "parts", other.alias("other"))
    split = split.select("fingerprint", F.bit_count("fingerprint").alias("ones"), F.when(F.col("parts").isNull(), F.col("block")).otherwise(
        F.xxhash64("block", F.least(own, "other"), F.greatest(own, "other"))).alias("group"))

    def compare(rows: pa.Table) -> pa.RecordBatch:
        group, ones = rows.column("group").to_numpy(), rows.column("ones").to_numpy()
        values = rows.column("fingerprint").to_numpy().view(np.uint64)
        bounds = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]])) if len(group) else [0]
        a, b = [values[:0]], [values[:0]]
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            if end - start > 1:
                own = values[start:end]
                first = near(own, ones[start:end], radius)
                linked = first != np.arange(len(own))
                a.append(own[linked])
                b.append(own[first[linked]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], names=["a", "b"])

    return split.repartition("group").sortWithinPartitions("group", "ones").mapInArrow(
        whole_groups(compare, "group"), "a long, b long")


def near_copies(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of each document.

    Words are runs of anything but white space, A-Z in lower case. A text of fewer than
    ``shingle`` words is one shingle; a null or wordless one has fingerprint 0. Fingerprints that
    differ in at most ``radius`` bits are linked, and links chain. ``docs`` needs
    doc_id and text; other columns are ignored. Returns one row per input row: doc_id,
    key (hash of doc_id and text), fingerprint, component_id, the smallest doc_id of the
    group (null only if none has one), and keeper, the key of the document to keep.
    """
    found = saved(fingerprints(docs, shingle), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "key"))
    distinct = saved(found.groupBy("fingerprint").agg(first.alias("first")), "distinct-fingerprints")
    groups = components(close_links(distinct, radius))
    member = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    firsts = member.groupBy("component").agg(F.min("first").alias("first"))
    # Stored before the join, so that Spark can split the fingerprint of a text with very many copies.
    group = saved(member.drop("first").join(firsts, "component").select(
        "fingerprint", F.col("first.doc_id").alias("component_id"), F.col("first.key").alias("keeper")), "fingerprint-groups")
    return found.join(group, "fingerprint").select("doc_id", "key", "fingerprint", "component_id", "keeper")


def without_near_copies(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """One document of each group, with all columns: that of the smallest doc_id. Repeated rows go, too."""
    keep = near_copies(docs, shingle, radius).filter("key = keeper").select(F.col("key").alias("keeper")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", F.col("text").cast("binary")).alias("key"))
    kept = rows.join(keep, rows["key"] == keep["keeper"], "left_semi").dropDuplicates(["key"])
    return kept.select(*(F.col("row")[name].alias(name) for name in docs.columns))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their fingerprints and near-copy groups."""
    found = near_copies(spark.read.parquet(table_path(tables_dir, "documents")))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
