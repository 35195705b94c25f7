"""Helpers shared by the corpus operators: batches of text, saved tables, hashed words."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rfmkit.session import new_work_path

#: Bytes that separate words when words are runs of anything but white space.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])


def tokenizer_dir() -> str:
    """The folder of tokenizer files, from the environment variable TOKENIZER_DIR."""
    return os.environ["TOKENIZER_DIR"]


def kind_of(table: DataFrame, column: str) -> str:
    """The column's type as a schema string has it."""
    return table.schema[column].dataType.simpleString()


def saved(table: DataFrame, name: str) -> DataFrame:
    """The table written once to the shared work folder and read back, which cuts its lineage."""
    path = new_work_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def slices(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows that hold about ``size`` bytes of one text or binary column."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


_STEP = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def powers(base: int, length: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < length:
        known = np.full(max(length, 1 << 16), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known[:length]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: About how many values are summed at once, which bounds what a worker needs besides its text.
VALUES_AT_A_TIME = 1 << 15


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _STEP, table: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each run values[start:end], from one running sum over many runs.

    Equal runs have equal hashes wherever they stand. With ``table``, ``values`` are places in it.
    """
    found, inverse = np.empty(len(starts), np.uint64), pow(base, -1, 2**64)
    step = max(1, VALUES_AT_A_TIME * len(starts) // max(1, len(values)))
    for k in range(0, len(starts), step):
        low, high = int(starts[k:k + step].min()), int(ends[k:k + step].max())
        part = values[low:high] if table is None else table[values[low:high]]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * powers(base, len(part)), out=total[1:])
        first, last = starts[k:k + step] - low, ends[k:k + step] - low
        found[k:k + step] = mixed((total[last] - total[first]) * powers(inverse, len(part) + 1)[first])
    return found


class Words:
    """The words of a few documents in one run of numpy arrays.

    ``first[i]:first[i + 1]`` are the words of document i; word w is the bytes
    ``data[start[w]:end[w]]`` and has the 64-bit hash ``hashes[w]``. Words are runs of
    bytes outside ``separators``; a null text has none.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False):
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        low, high = (int(offsets[0]), int(offsets[-1])) if len(texts) else (0, 0)
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[low:high] if raw is not None and high > low else np.zeros(0, np.uint8)
        if lower:
            data = np.frombuffer(data.tobytes().lower(), np.uint8)
        bounds = offsets - low if len(texts) else np.zeros(1, np.int64)
        inside = np.ones(256, bool)
        inside[list(separators)] = False
        word = inside[data]
        begins, stops = word.copy(), word.copy()
        begins[1:] &= ~word[:-1]
        stops[:-1] &= ~word[1:]
        edges = bounds[:-1][bounds[:-1] < bounds[1:]]
        begins[edges] = word[edges]
        stops[edges[1:] - 1] = word[edges[1:] - 1]
        self.data = data
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.start, bounds)
        self.hashes = run_hashes(data, self.start, self.end, table=_byte_values())
        self.doc = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every run of ``length`` words inside one document."""
        starts = np.arange(max(0, len(self.hashes) - length + 1))
        starts = starts[self.doc[starts] == self.doc[starts + length - 1]] if len(starts) else starts
        return starts, run_hashes(self.hashes, starts, starts + length)

    def text(self, start: int, end: int) -> bytes:
        """The words start..end-1, joined by single spaces."""
        data = self.data
        return b" ".join([data[a:b].tobytes() for a, b in zip(self.start[start:end], self.end[start:end], strict=True)])
