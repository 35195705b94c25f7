"""Find and remove benchmark passages in training documents.

The benchmark's word windows are hashed and sent to every worker, a bounded block of
items at a time; each document's windows are looked up there and hits are checked word
by word. Documents are never shuffled. A worker's index takes about three times the block's text.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmkit.llm.common import Words, saved, slices
from rfmkit.session import table_path

WINDOW = 10
#: Separators when words are runs of letters, digits and characters beyond ASCII.
NOT_IN_WORDS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
#: Most bytes of benchmark text sent to the workers at once; a larger benchmark takes more blocks, one after another.
BLOCK_BYTES = 128 << 20


class Passages:
    """The word windows of benchmark items: sorted hashes, and where each window stands in one text.

    ``items`` has item_id and text. The text holds all words, lower case, each followed by a space.
    ``windows`` has, by number of words, the hashes and places.
    """

    def __init__(self, items: pa.Table, window: int):
        texts, bounds, size = [], [np.zeros(1, np.int64)], 0
        found: dict[int, list] = defaultdict(list)
        for batch in items.to_batches():
            for rows in slices(batch, "text", 1 << 20):
                words = Words(rows.column("text"), NOT_IN_WORDS, lower=True)
                places = size + np.append(0, np.cumsum(words.end - words.start + 1))
                count = np.diff(words.first)
                for length in np.unique(np.minimum(count[count > 0], window)).tolist():
                    starts, hashes = words.windows(length)
                    own = (count[words.doc[starts]] == length) | (length == window)
                    found[length].append((hashes[own], places[starts[own]].astype(np.int32)))
                texts.append(words.text(0, len(words.start)) + b" " * (len(words.start) > 0))
                bounds.append(places[words.first[1:]])
                size = int(places[-1])
        self.text, self.ends = b"".join(texts), np.concatenate(bounds)[1:]
        self.ids = items.column("item_id").to_pylist()
        self.windows = {}
        for length, parts in found.items():
            hashes, places = (np.concatenate(column) for column in zip(*parts, strict=True))
            order = np.argsort(hashes, kind="stable")
            self.windows[length] = hashes[order], places[order]

    def items(self, length: int, value: int, words: bytes) -> set[str | None]:
        """The ids of the items that have these words, whose hash is ``value``, as a window."""
        hashes, places = self.windows[length]
        low, high = (np.searchsorted(hashes, np.uint64(value), side) for side in ("left", "right"))
        same = [place for place in places[low:high].tolist() if self.text.startswith(words + b" ", place)]
        return {self.ids[k] for k in np.searchsorted(self.ends, same, "right").tolist()}


def scan(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, whole_rows: bool = False) -> DataFrame:
    """Words of each document that lie in a passage shared with the benchmark.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored. Texts are lower-cased (A-Z). A passage is ``window`` consecutive words of an
    item, or a shorter item's whole text; null and wordless texts have none. Returns
    one row per input row: doc_id, n_words, spans (array of first word and word after the
    last), items (sorted distinct ids; an item without an id adds spans only). With
    ``whole_rows`` doc_id is a struct of all columns but the text, which follows as it is.
    """
    bench = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).distinct()
    size = bench.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    # Each text goes to the workers once: it is most of a row.
    identity = F.struct(*(name for name in docs.columns if name != "text")) if whole_rows else F.col("doc_id")
    text = F.col("text") if whole_rows else F.col("text").cast("binary")
    state = docs.select(identity.alias("doc_id"), text.alias("text"), F.lit(0).cast("long").alias("n_words"),
                        F.expr("cast(array() as array<struct<start: int, end: int>>)").alias("spans"),
                        F.expr("cast(array() as array<string>)").alias("items"))
    for block in range(blocks):
        items = bench.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        # Stored between blocks, so that a worker holds the index of one block only.
        state = (saved(state, "scanned") if block else state).mapInArrow(_scanner(Passages(items, window)), state.schema)
    return state if whole_rows else state.drop("text")


def _scanner(passages: Passages):
    """A function that adds the hits of one block of benchmark windows to batches of documents."""

    def hits(words: Words) -> tuple[np.ndarray, dict[int, set]]:
        change, items = np.zeros(len(words.start) + 1, np.int32), defaultdict(set)
        for length, (hashes, _) in passages.windows.items():
            starts, values = words.windows(length)
            known_items: dict[bytes, set] = {}
            known = hashes[np.minimum(np.searchsorted(hashes, values), len(hashes) - 1)] == values
            for start, value in zip(starts[known].tolist(), values[known].tolist(), strict=True):
                text = words.text(start, start + length)
                if text not in known_items:
                    known_items[text] = passages.items(length, value, text)
                if ids := known_items[text]:
                    items[int(words.doc[start])] |= ids
                    change[start] += 1
                    change[start + length] -= 1
        return change[:-1].cumsum() > 0, items

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", 2_000_000):
                words = Words(rows.column("text"), NOT_IN_WORDS, lower=True)
                hit, items = hits(words)
                spans, ids = rows.column("spans").to_pylist(), rows.column("items").to_pylist()
                for doc in items:
                    low, high = words.first[doc], words.first[doc + 1]
                    own = hit[low:high].copy()
                    for span in spans[doc]:
                        own[span["start"]:span["end"]] = True
                    edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist()
                    spans[doc] = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)]
                    ids[doc] = sorted({*ids[doc], *items[doc]} - {None})
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("text"), pa.array(np.diff(words.first), pa.int64()),
                     pa.array(spans, rows.column("spans").type), pa.array(ids, rows.column("items").type)],
                    names=rows.schema.names)

    return scanned


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: how many words are shared with the benchmark, with how many items, and a digest of their ids."""
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    found = scan(docs, benchmark, window).withColumn("n_hit", length)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that share no passage with the benchmark, all columns as they are."""
    clean = scan(docs, benchmark, window, whole_rows=True).filter(F.size("spans") == 0)
    return clean.select(*(F.col(name) if name == "text" else F.col("doc_id")[name].alias(name) for name in docs.columns))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents against all benchmark items, by windows of ten words."""
    return contamination(spark.read.parquet(table_path(tables_dir, "documents")),
                         spark.read.parquet(table_path(tables_dir, "benchmark")))
