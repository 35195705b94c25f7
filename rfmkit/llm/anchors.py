"""Find the few short word windows that a long repeated passage cannot do without.

Of all short windows inside a long one, the one with the smallest hash is its anchor.
Equal long windows have equal anchors, and neighbouring windows mostly share theirs, so
looking at anchors alone finds every long window that may occur twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmkit.llm.common import Words, kind_of, saved, slices

#: Bytes of text that a worker takes at a time.
TEXT_AT_A_TIME = 1_000_000


def with_key(docs: DataFrame) -> DataFrame:
    """doc_id, text, and a key that is never null and tells rows with equal doc_id but other text apart."""
    text = F.col("text").cast("binary").alias("text")
    return docs.select("doc_id", text).withColumn("key", F.xxhash64("doc_id", "text"))


def owners(words: Words, short: int, long: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and anchor of each ``long`` window, and the hash of the short window at each word."""
    starts, hashes = words.windows(short)
    at = np.zeros(len(words.hashes), np.uint64)
    at[starts] = hashes
    bits = np.uint64(max(1, len(at)).bit_length())
    # The position in the low bits makes the leftmost of equal windows the smallest.
    least = (at >> bits << bits) | np.arange(len(at), dtype=np.uint64)
    width, reach = long - short + 1, 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:]) if len(least) > reach else least[:0]
        reach *= 2
    rest = width - reach
    least = np.minimum(least[:len(least) - rest], least[rest:]) if len(least) > rest else least[:0]
    begin = np.arange(max(0, len(words.hashes) - long + 1))
    begin = begin[words.doc[begin] == words.doc[begin + long - 1]] if len(begin) else begin
    return begin, (least[begin] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), at


def word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Batches with a text column in moderate runs of rows, with their words."""
    for batch in batches:
        for rows in slices(batch, "text", TEXT_AT_A_TIME):
            yield rows, Words(rows.column("text"))


def marked(rows: pa.RecordBatch, words: Words) -> np.ndarray:
    """For each word, how often the anchor marked there occurs in all documents; 0 where none is."""
    marks = rows.column("marks")
    times = np.zeros(len(words.hashes), np.int64)
    lengths = np.diff(np.asarray(marks.offsets))
    flat = marks.flatten()
    at = flat.field("at").to_numpy(zero_copy_only=False) + np.repeat(words.first[:-1], lengths)
    times[at] = flat.field("times").to_numpy(zero_copy_only=False)
    return times


def repeated_anchors(docs: DataFrame, short: int, long: int, earlier: DataFrame | None = None,
                     earlier_short: int = 0) -> DataFrame:
    """Per document, the anchors of its ``long`` windows that occur more than once in all documents.

    ``docs`` comes from ``with_key``; the result has doc_id, key and marks (array of
    word position and number of occurrences). With ``earlier``, the result for a
    smaller ``earlier_short``, only windows whose earlier anchor was repeated are looked at.
    """
    kind = kind_of(docs, "doc_id")
    first = earlier is None

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in word_batches(batches):
            starts, anchor, hashes = owners(words, short, long)
            if not first:
                _, before, _ = owners(words, earlier_short, long)
                anchor = anchor[marked(rows, words)[before] > 0]
            anchor = np.unique(anchor)
            doc = words.doc[anchor]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(doc)), rows.column("key").take(pa.array(doc)),
                 pa.array(hashes[anchor].view(np.int64)), pa.array((anchor - words.first[doc]).astype(np.int32))],
                names=["doc_id", "key", "window", "at"])

    texts = docs if first else joined(docs, earlier)
    anchors = saved(texts.mapInArrow(found, f"doc_id {kind}, key long, window long, at int"), "anchors")
    # Stored before the join, so that Spark can split a window that very many documents share.
    counts = saved(anchors.groupBy("window").agg(F.count("*").alias("times")).filter("times > 1"), "repeated-windows")
    return anchors.join(counts, "window").groupBy("doc_id", "key").agg(F.collect_set(F.struct("at", "times")).alias("marks"))


def joined(docs: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    """Documents with what was found in them, matched on key and (null-safe) doc_id."""
    other = found.withColumnsRenamed({"doc_id": "_doc_id", "key": "_key"})
    on = (docs["key"] == other["_key"]) & docs["doc_id"].eqNullSafe(other["_doc_id"])
    return docs.join(other, on, how).drop("_doc_id", "_key")


def whole_groups(compare: Callable[[pa.Table], pa.RecordBatch], column: str,
                 rows_at_a_time: int = 50_000) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For mapInArrow over sorted partitions: call ``compare`` with runs of rows that hold all rows of each value."""

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            waiting.append(batch)
            size += batch.num_rows
            if size < rows_at_a_time or batch.num_rows == 0:
                continue
            values = batch.column(column).to_numpy(zero_copy_only=False)
            cut = int(np.searchsorted(values, values[-1]))
            if cut or waiting[-2:-1] and waiting[-2].column(column)[-1] != batch.column(column)[0]:
                yield compare(pa.Table.from_batches([*waiting[:-1], batch.slice(0, cut)]))
                waiting = [batch.slice(cut)]
                size = batch.num_rows - cut
        if size:
            yield compare(pa.Table.from_batches(waiting))

    return grouped
