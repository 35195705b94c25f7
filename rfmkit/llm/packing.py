"""Pack tokenised documents into as few fixed-length training sequences as possible.

Only lengths decide what fits where, and there are at most as many lengths as a
sequence has tokens. The plan is therefore made on a table of counts per length: the
longest pieces first get combinations of one, two or three pieces that fill their gap
exactly, many sequences at a time, and what is left goes to the gap it fits best.
Spark numbers the pieces of each length and looks up each one's place in the plan.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rfmkit.llm.common import kind_of, saved, slices, tokenizer_dir
from rfmkit.llm.token_counts import byte_alphabet
from rfmkit.session import table_path

CAPACITY = 2048
#: Follows every document's tokens.
END_OF_DOCUMENT = 0
#: Pieces that are numbered in one task.
PIECES_AT_A_TIME = 200_000
#: The split pattern of byte-level vocabularies of this kind.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> tiktoken.Encoding:
    """A fast encoder with the ids of one byte-level ``tokenizers`` JSON file; one per worker."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    byte = {char: value for value, char in enumerate(byte_alphabet())}
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {bytes([byte[c] for c in token]): k for token, k in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


#: The fast encoder fails on much longer stretches of white space.
LONGEST_SPACE = 100_000


@functools.lru_cache(maxsize=2)
def encoding(path: str) -> Callable[[str], list[int]]:
    """A function from a text to its ids under a byte-level ``tokenizers`` JSON file."""
    fast = encoder(path)
    exact = functools.cache(lambda: Tokenizer.from_file(path))  # rarely needed, and as large as the fast one

    def encode(text: str) -> list[int]:
        if len(text) > LONGEST_SPACE and any(len(space[0]) > LONGEST_SPACE for space in re.finditer(r"\s+", text)):
            return exact().encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all")

    return encode


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Every document's tokens and an end mark, in pieces of at most ``capacity``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, a null text counts
    as empty and repeated rows are tokenised each. Returns doc_id, piece (from 0), start
    (tokens before it), length and ids (little-endian unsigned 32-bit numbers). Only a
    longer document is cut; its first piece takes the remainder.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(tokenizer)
        for batch in batches:
            for rows in slices(batch, "text", 2_000_000):
                found = []
                for doc_id, text in zip(rows.column("doc_id"), rows.column("text").to_pylist(), strict=True):
                    ids = np.array([*encode(text or ""), END_OF_DOCUMENT], "<u4").tobytes()
                    size = len(ids) // 4
                    bounds = sorted({0, *range(size, 0, -capacity)})
                    found += [(doc_id, k, a, b - a, ids[4 * a:4 * b]) for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                ids, *numbers, tokens = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.as_py() for x in ids], rows.column("doc_id").type), pa.array(numbers[0], pa.int32()),
                     pa.array(numbers[1], pa.int64()), pa.array(numbers[2], pa.int64()), pa.array(tokens, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        cut, f"doc_id {kind_of(docs, 'doc_id')}, piece int, start long, length long, ids binary")


class Stock:
    """How many pieces of each length are left, and which lengths add up to a sum."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.copy()
        self.no_pair = np.zeros(len(counts), bool)  # stays true: pieces only get fewer

    def pair(self, total: int) -> tuple[int, int] | None:
        """The pair of lengths with this sum whose longer one is longest."""
        if total < 2 or self.no_pair[total]:
            return None
        longer = np.arange(total - 1, (total - 1) // 2, -1)
        fits = (self.left[longer] > 0) & (self.left[total - longer] > (longer * 2 == total))
        if not fits.any():
            self.no_pair[total] = True
            return None
        return int(longer[fits.argmax()]), total - int(longer[fits.argmax()])

    def filling(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three available lengths that fill the gap exactly."""
        if self.left[gap]:
            return (gap,)
        if found := self.pair(gap):
            return found
        first = np.arange(gap - 2, 0, -1)
        for a in first[(self.left[first] > 0) & ~self.no_pair[gap - first]].tolist():
            if (rest := self.pair(gap - a)) and all(self.left[x] >= n for x, n in Counter((a, *rest)).items()):
                return a, *rest
        return None

    def take(self, lengths: tuple[int, ...]) -> int:
        """Use up the combination as often as it is there."""
        need = Counter(lengths)
        times = min(int(self.left[x]) // n for x, n in need.items())
        for x, n in need.items():
            self.left[x] -= n * times
        return times


def plan(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths that share a sequence, and how many sequences get each.

    ``counts[n]`` is the number of pieces of length n; the last n is the capacity.
    """
    capacity, stock, combinations = len(counts) - 1, Stock(counts), []
    if counts[capacity]:
        combinations.append(((capacity,), stock.take((capacity,))))
    for length in range(capacity - 1, 0, -1):
        while stock.left[length]:
            stock.left[length] -= 1  # the one that needs filling is not its own filling
            rest = stock.filling(capacity - length)
            stock.left[length] += 1
            if rest is None:
                break
            combinations.append(((length, *rest), stock.take((length, *rest))))
    while len(there := np.flatnonzero(stock.left)):
        chosen, gap, left = [int(there[-1])], capacity - int(there[-1]), stock.left.copy()
        left[chosen[0]] -= 1
        while len(fits := np.flatnonzero(left[:gap + 1])):
            chosen.append(int(fits[-1]))
            left[chosen[-1]] -= 1
            gap -= chosen[-1]
        combinations.append((tuple(chosen), stock.take(tuple(chosen))))
    return combinations


def places(combinations: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """For each length, runs of its pieces with their first sequence and their offsets there."""
    used, sequence, runs = Counter(), 0, []
    for lengths, times in combinations:
        offsets = dict.fromkeys(lengths, ())
        at = 0
        for length in lengths:
            offsets[length] += (at,)
            at += length
        for length, there in offsets.items():
            runs.append((length, used[length], sequence, there))
            used[length] += len(there) * times
        sequence += times
    return pd.DataFrame(runs, columns=["length", "first", "sequence", "offsets"]).sort_values(["length", "first"])


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces with a ``length`` of 1 to ``capacity``.

    Other columns stay as they are, so they may hold tokens or digests; the order of
    equal lengths follows a hash of all columns. ``pieces`` is read more than once and
    should be a stored table. An empty table stays empty.
    """
    sizes = pieces.groupBy("length").count().collect()  # at most one row per length
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in sizes:
        counts[length] = count
    runs = places(plan(counts))
    # A length may be very common, so its pieces are numbered in parts and the parts put end to end.
    parts = int(counts.sum()) // PIECES_AT_A_TIME + 1
    names = pieces.columns
    keyed = pieces.select(F.struct(*names).alias("row"), "length", F.xxhash64(*names).alias("order"))
    keyed = keyed.withColumn("part", F.pmod("order", F.lit(parts)))
    before = keyed.groupBy("length", "part").count().select(
        "length", "part", (F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")).alias("before"))
    numbered = keyed.withColumn("number", F.row_number().over(
        Window.partitionBy("length", "part").orderBy("order", "row"))).join(before, ["length", "part"])

    scale = 1 << 44
    keys = runs["length"].to_numpy(np.int64) * scale + runs["first"].to_numpy(np.int64)
    first, sequence, offsets = runs["first"].to_numpy(np.int64), runs["sequence"].to_numpy(np.int64), runs["offsets"].tolist()
    copies = np.array([len(x) for x in offsets], np.int64)
    starts = np.array([x for run in offsets for x in run], np.int64)
    start_at = np.cumsum(copies) - copies

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        number = number.to_numpy(np.int64)
        run = np.searchsorted(keys, length.to_numpy(np.int64) * scale + number, side="right") - 1
        number = number - first[run]
        return pd.DataFrame({"sequence_id": sequence[run] + number // copies[run],
                             "offset": starts[start_at[run] + number % copies[run]]})

    placed = numbered.select("row", place("length", F.col("before") + F.col("number") - 1).alias("place"))
    return placed.select(*[F.col("row")[name].alias(name) for name in names], "place.sequence_id", "place.offset")


def pack_texts(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Each piece of each document with its place, and the checksum of its tokens instead of them."""
    pieces = token_pieces(docs, tokenizer, capacity).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(saved(pieces, "token-pieces"), capacity)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return pack_texts(docs, os.path.join(tokenizer_dir(), "byte_bpe_50k.json"))
