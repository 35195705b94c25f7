"""Remove passages of a fixed number of words that occur more than once.

Lengths double level by level, for 35 words from 5 over 9 and 18: only where windows of one
length repeat are those of the next compared. Each level looks at windows that still may
repeat, so its work shrinks with what survives.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmkit.llm.anchors import joined, marked, owners, repeated_anchors, whole_groups, with_key, word_batches
from rfmkit.llm.common import kind_of, mixed, run_hashes
from rfmkit.session import table_path

WORDS_PER_WINDOW = 35
#: No level starts with windows shorter than this; shorter ones repeat by chance.
SHORTEST = 5
#: An anchor found more often has each of its windows sent on its own, so that no task gets them all.
FREQUENT = 100_000


def levels(length: int) -> list[int]:
    """Window lengths, each at most twice the one before, up to ``length``."""
    found = [length]
    while (half := (found[0] + 1) // 2) >= SHORTEST:
        found.insert(0, half)
    return found if len(found) > 1 else [(length + 1) // 2, length]


def in_pairs(hashes: np.ndarray, salt: int) -> np.ndarray:
    """Keys under which equal hashes meet: one for all tasks, and one for each further pair found here.

    Two equal windows prove each other repeated, so only the first pair (or three) of a
    task has to meet those of other tasks.
    """
    order = np.argsort(hashes, kind="stable")
    sizes = np.diff(np.flatnonzero(np.concatenate([[True], hashes[order][1:] != hashes[order][:-1], [True]]))) if len(order) else order
    rank = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    pair = np.where(rank == np.repeat(sizes, sizes) // 2 * 2, 0, rank // 2).astype(np.uint64)
    keys = hashes.copy()
    keys[order] = np.where(pair > 0, mixed(hashes[order] + pair * np.uint64(salt % 2**64 | 1)), hashes[order])
    return keys


def repeated_spans(docs: DataFrame, length: int, frequent: int = FREQUENT) -> DataFrame:
    """Per document with any, the words covered by a window of ``length`` words that also starts elsewhere.

    ``docs`` comes from ``with_key``. Returns doc_id, key and starts, the first words of those windows.
    """
    kind = kind_of(docs, "doc_id")
    marks, before = None, 0
    for short in levels(length)[:-1]:
        marks, before = repeated_anchors(docs, short, length, marks, before), short

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in word_batches(batches):
            starts, anchor, short_hashes = owners(words, before, length)
            times = marked(rows, words)[anchor]
            starts, anchor, times = starts[times > 0], anchor[times > 0], times[times > 0]
            hashes = run_hashes(words.hashes, starts, starts + length)
            alone = times > frequent
            group = short_hashes[anchor]
            group[alone] = in_pairs(hashes[alone], rows.column("key")[0].as_py())
            first = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | alone)
            doc = words.doc[anchor[first]]
            offsets = pa.array(np.append(first, len(starts)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(doc)), rows.column("key").take(pa.array(doc)),
                 pa.array(group[first].view(np.int64)), pa.array((starts[first] - words.first[doc]).astype(np.int32)),
                 pa.ListArray.from_arrays(offsets, pa.array(hashes.view(np.int64)))],
                names=["doc_id", "key", "anchor", "start", "windows"])

    def compare(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks().to_batches()[0]
        hashes = rows.column("windows").flatten().to_numpy(zero_copy_only=False)
        sizes = np.diff(np.asarray(rows.column("windows").offsets))
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        repeated = np.zeros(len(hashes), bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        row = np.repeat(np.arange(len(sizes)), sizes)
        start = rows.column("start").to_numpy()[row] + np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]
        row, start = row[repeated], start[repeated]
        there, first = np.unique(row, return_index=True)
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id").take(pa.array(there)), rows.column("key").take(pa.array(there)),
             pa.ListArray.from_arrays(pa.array(np.append(first, len(row)).astype(np.int32)), pa.array(start.astype(np.int32)))],
            names=["doc_id", "key", "starts"])

    candidates = joined(docs, marks).mapInArrow(
        windows, f"doc_id {kind}, key long, anchor long, start int, windows array<long>")
    found = candidates.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        whole_groups(compare, "anchor"), f"doc_id {kind}, key long, starts array<int>")
    return found.groupBy("doc_id", "key").agg(F.flatten(F.collect_list("starts")).alias("starts"))


def without_repeats(docs: DataFrame, length: int = WORDS_PER_WINDOW, frequent: int = FREQUENT) -> DataFrame:
    """Each document without the words of passages that occur more than once.

    Words are runs of anything but white space. A word goes if any ``length``
    consecutive words around it also start at another place, in the same document or
    another; places are judged on the input. ``docs`` needs doc_id and text; other
    columns are ignored, null and shorter texts lose nothing and repeated rows lose all
    windows they have. Returns one row per input row: doc_id, n_words, n_removed and
    text, the kept words joined by single spaces.
    """
    docs = with_key(docs)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, removed = [], [], []
            for text, starts in zip(batch.column("text"), batch.column("starts"), strict=True):
                words = (text.as_py() or b"").split()
                sizes.append(len(words))
                removed.append(0)
                if starts.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    at = starts.values.to_numpy()
                    np.add.at(change, at, 1)
                    np.add.at(change, at + length, -1)
                    keep = change[:-1].cumsum() == 0
                    removed[-1] = int(len(words) - keep.sum())
                    words = compress(words, keep)
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "text"])

    return joined(docs, repeated_spans(docs, length, frequent), "left").drop("key").mapInArrow(
        kept, f"doc_id {kind_of(docs, 'doc_id')}, n_words long, n_removed long, text string")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without repeated 35-word passages: counts and a digest of the kept words."""
    found = without_repeats(spark.read.parquet(table_path(tables_dir, "documents")))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
