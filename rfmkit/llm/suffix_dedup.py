"""Find passages that documents share, with a sparse suffix array.

Only suffixes that start at an anchor (see ``anchors``) are retained. Sorted by their
words, suffixes with the longest common beginnings are neighbours; comparing neighbours
tells how far a match reaches to the right, and comparing the words before the anchor
how far it reaches to the left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmkit.llm.anchors import joined, marked, repeated_anchors, whole_groups, with_key, word_batches
from rfmkit.llm.common import Words, kind_of, mixed, run_hashes
from rfmkit.session import table_path

#: Least number of words of a passage.
PASSAGE_WORDS = 50
ANCHOR_WORDS = 8
#: Where an anchor is found more often, the suffix at every word around it is retained, so that no task gets them all.
FREQUENT = 100_000
#: What is known of a suffix before it meets those of other tasks; where a repeated row was seen twice, the smallest holds.
HAS_COPY, OPEN, IS_COPY = 0, 1, 2


def around(words: Words, at: np.ndarray, low: int, high: int) -> np.ndarray:
    """32-bit hashes of the words at+low .. at+high-1 of each position; 0 beyond its document."""
    value = (words.hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    place = at[:, None] + np.arange(low, high)
    inside = (place >= words.first[words.doc[at]][:, None]) & (place < words.first[words.doc[at] + 1][:, None])
    return np.where(inside, value[np.where(inside, place, 0)], 0).astype(">u4")


def binary(values: np.ndarray) -> pa.Array:
    """One binary value for each row of a matrix."""
    width = values.shape[1] * values.itemsize
    offsets = np.arange(len(values) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(values.tobytes())])


def by_document(rows: pa.RecordBatch, *names: str) -> np.ndarray:
    """The order of the rows by these columns, nulls first."""
    return np.asarray(pc.sort_indices(rows, [(name, "ascending") for name in names], null_placement="at_start"))


def passages(docs: DataFrame, length: int = PASSAGE_WORDS, anchor: int = ANCHOR_WORDS, frequent: int = FREQUENT) -> DataFrame:
    """Passages of at least ``length`` words that occur more than once.

    Words are runs of anything but white space. ``docs`` needs doc_id and text; other
    columns are ignored. Rows equal in doc_id and text are taken as one document; null
    and shorter texts have no passages. Of each ``length`` consecutive words the first
    occurrence by doc_id, then position, is the one to keep. Returns doc_id, key (see
    ``with_key``), and two arrays of word ranges (start, end): kept, first occurrences
    that occur again, and repeated, the later ones. Documents without any are left out.
    """
    kind, before = kind_of(docs, "doc_id"), length - anchor
    docs = with_key(docs)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in word_batches(batches):
            times = marked(rows, words)
            # A repeated row is no copy of the first one.
            again = np.ones(rows.num_rows, bool)
            again[np.unique(rows.column("key").to_numpy(), return_index=True)[1]] = False
            times[again[words.doc]] = 0
            sparse = np.flatnonzero((times > 0) & (times <= frequent))
            dense = np.unique(np.flatnonzero(times > frequent)[:, None] - np.arange(before + 1))
            dense = dense[(dense >= 0) & (dense + length <= len(times))]
            dense = dense[words.doc[dense] == words.doc[np.minimum(dense + length, len(times)) - 1]] if len(dense) else dense
            at = np.concatenate([sparse, dense])
            if not len(at):
                continue
            ahead, behind = around(words, at, 0, length), around(words, at, -before, 0)[:, ::-1]
            behind[len(sparse):] = 0
            size = np.where(np.arange(len(at)) < len(sparse), anchor, length)
            group = run_hashes(words.hashes, at, at + size)
            # Copies within this run of documents need not meet the other tasks' suffixes.
            whole = np.concatenate([ahead, behind], axis=1).astype(np.uint64)
            context = run_hashes(whole.ravel(), np.arange(len(at)) * whole.shape[1], np.arange(1, len(at) + 1) * whole.shape[1])
            context = mixed(context + size.astype(np.uint64))
            place = np.empty(rows.num_rows, np.int64)
            place[by_document(rows, "doc_id", "key")] = np.arange(rows.num_rows)
            order = np.lexsort((at, place[words.doc[at]], context))
            same = context[order][1:] == context[order][:-1]
            state = np.full(len(at), OPEN, np.int8)
            state[order[:-1][same]] = HAS_COPY
            state[order[1:][same]] = IS_COPY
            doc = words.doc[at]
            group = np.where(state == IS_COPY, mixed(group + at.astype(np.uint64)), group)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(doc)), rows.column("key").take(pa.array(doc)), pa.array(group.view(np.int64)),
                 pa.array((at - words.first[doc]).astype(np.int32)), pa.array(state), binary(ahead), binary(behind)],
                names=["doc_id", "key", "suffix_group", "at", "state", "ahead", "behind"])

    def compare(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks().to_batches()[0]
        matrix = lambda name, width: np.frombuffer(b"".join(rows.column(name).to_pylist()), ">u4").reshape(-1, width)
        ahead, behind = matrix("ahead", length), matrix("behind", before)
        group, state = rows.column("suffix_group").to_numpy(), rows.column("state").to_numpy()
        same = (ahead[1:] == ahead[:-1]) & (ahead[1:] != 0)
        reach = np.where(same.all(axis=1), length, same.argmin(axis=1)) * (group[1:] == group[:-1])
        # By document from here on, so that the first of equal suffixes is the one to keep.
        order = by_document(rows, "doc_id", "key", "at", "suffix_group", "state")
        key, at = rows.column("key").to_numpy()[order], rows.column("at").to_numpy()[order]
        twice = np.append(False, (key[1:] == key[:-1]) & (at[1:] == at[:-1]) & (group[order][1:] == group[order][:-1]))
        order, at, state = order[~twice], at[~twice], state[order[~twice]]
        first, later = np.zeros((2, len(order), before + 1), bool)
        left = np.zeros(len(order), np.uint64)
        for r in range(before + 1):  # r words before the anchor, the other length - r from it on
            there = ahead[order, length - r - 1] != 0
            if r:
                left = mixed(left + behind[order, r - 1].astype(np.uint64) + np.uint64(r << 32))
                there &= behind[order, r - 1] != 0
            run = np.append(0, np.cumsum(reach < length - r)).astype(np.uint64)[order]
            value = mixed(left ^ mixed(run + np.uint64(1)))
            rank = np.flatnonzero(there & (state != IS_COPY))
            rank = rank[np.argsort(value[rank], kind="stable")]
            equal = value[rank][1:] == value[rank][:-1]
            later[rank[1:][equal], r] = True
            first[rank[:-1][equal], r] = True
            first[there & (state == HAS_COPY), r] = True
            later[there & (state == IS_COPY), r] = True
        first &= ~later
        found = np.flatnonzero(first.any(axis=1) | later.any(axis=1))
        starts = lambda flags: pa.ListArray.from_arrays(
            pa.array(np.append(0, np.cumsum(flags[found].sum(axis=1))).astype(np.int32)),
            pa.array((at[found][:, None] - np.arange(before + 1))[flags[found]].astype(np.int32)))
        there = pa.array(order[found])
        return pa.RecordBatch.from_arrays([rows.column("doc_id").take(there), rows.column("key").take(there), starts(first), starts(later)],
                                          names=["doc_id", "key", "kept", "repeated"])

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged(starts: np.ndarray) -> list[dict]:
            new = np.diff(starts, prepend=-length - 1) > length
            return [{"start": a, "end": b + length} for a, b in zip(starts[new].tolist(), starts[np.append(new, True)[1:]].tolist(), strict=True)]

        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            repeated = [np.unique(x.values.to_numpy()) for x in batch.column("repeated")]
            # A window with several anchors may be the first at one of them only.
            kept = [np.setdiff1d(x.values.to_numpy(), y) for x, y in zip(batch.column("kept"), repeated, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("key"), pa.array([*map(merged, kept)], span), pa.array([*map(merged, repeated)], span)],
                names=["doc_id", "key", "kept", "repeated"])

    marks = repeated_anchors(docs, anchor, length)
    rows = joined(docs, marks).mapInArrow(
        suffixes, f"doc_id {kind}, key long, suffix_group long, at int, state byte, ahead binary, behind binary")
    found = rows.repartition("suffix_group").sortWithinPartitions("suffix_group", "ahead").mapInArrow(
        whole_groups(compare, "suffix_group"), f"doc_id {kind}, key long, kept array<int>, repeated array<int>")
    spans = "array<struct<start: int, end: int>>"
    return found.groupBy("doc_id", "key").agg(*(F.flatten(F.collect_list(x)).alias(x) for x in ("kept", "repeated"))).mapInArrow(
        ranges, f"doc_id {kind}, key long, kept {spans}, repeated {spans}")


def without_passages(docs: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """The documents with all columns, and in ``text`` only the first occurrence of each shared passage.

    What is kept of a text stays as it was, white space included.
    """
    found = passages(docs, length).filter(F.size("repeated") > 0).select(
        F.col("doc_id").alias("_doc_id"), F.col("key").alias("_key"), "repeated")

    @F.pandas_udf("string")
    def cut(texts, spans):
        def without(text, ranges):
            words = Words(pa.array([text.encode()]))
            data, at, kept = words.data.tobytes(), 0, []
            for span in ranges:
                kept.append(data[at:words.start[span["start"]]])
                at = words.start[span["end"]] if span["end"] < len(words.start) else len(data)
            return b"".join([*kept, data[at:]]).decode()

        return pd.Series([None if ranges is None else without(text, ranges) for text, ranges in zip(texts, spans, strict=True)], dtype=object)

    names = docs.columns
    rows = docs.select(F.struct(*names).alias("row"), F.xxhash64("doc_id", F.col("text").cast("binary")).alias("key"))
    rows = rows.join(found, (F.col("key") == F.col("_key")) & F.col("row.doc_id").eqNullSafe(F.col("_doc_id")), "left")
    # Only texts with something to cut go to Python.
    shared = F.when(F.col("repeated").isNotNull(), F.coalesce("row.text", F.lit("")))
    text = F.when(F.col("repeated").isNull(), F.col("row.text")).otherwise(cut(shared, "repeated"))
    return rows.select(*[text.alias(x) if x == "text" else F.col("row")[x].alias(x) for x in names])


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of 50 words or more that occurs more than once in all documents, one row per occurrence."""
    found = passages(spark.read.parquet(table_path(tables_dir, "documents")))
    spans = F.concat(*(F.transform(name, lambda x, keep=keep: F.struct(
        x["start"].alias("first_word"), (x["end"] - x["start"]).alias("n_words"), F.lit(keep).alias("kept")))
        for name, keep in (("kept", True), ("repeated", False))))
    return found.select("doc_id", F.inline(spans))
