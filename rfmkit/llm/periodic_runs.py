"""Find stretches of a text that repeat one period of words over and over, and collapse them.

A run with period q looks the same q words further on, and so do its windows. At each
scale, a power of two S up to the longest period, every window of S words marks its
smallest hash of S / 2 words. For any run with S <= q < 2 S, two equal marks lie q words
apart, so equal marks that far apart are the only places to look at: from each the match is
extended to both sides. Periods below the first scale are found by comparing the text with
itself at each such distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmkit.llm.common import Words, kind_of, mixed, powers, slices

#: Shortest run in words; a run also holds its period twice.
SHORTEST = 12
#: Periods from here on are found by marks, shorter ones directly.
FIRST_SCALE = 16
#: Bytes of text that a worker takes at a time.
TEXT_AT_A_TIME = 2_000_000
#: Base of the running sums; any odd number with well spread bits serves.
BASE = 0xBF58476D1CE4E5B9


def separated(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with a value of its own before, between and after documents, and each document's first place."""
    count = len(words.first)
    own = mixed(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))
    return np.insert(words.hashes, words.first, own), words.first[:-1] + np.arange(1, count)


def short_periods(values: np.ndarray, shortest: int) -> list[np.ndarray]:
    """Rows (start, end, period) of all stretches that repeat at a distance below the first scale."""
    found = []
    for period in range(1, min(FIRST_SCALE, len(values))):
        breaks = np.flatnonzero(values[period:] != values[:-period])
        long = np.flatnonzero(np.diff(breaks) > max(shortest - period, period))
        start, end = breaks[long] + 1, breaks[long + 1] + period
        found.append(np.stack([start, end, np.full(len(start), period)], axis=1))
    return found


class RunningSum:
    """Hashes of runs of values, from one running sum; runs with equal values have equal hashes."""

    def __init__(self, values: np.ndarray):
        size = len(values) + 1
        self.powers, self.inverse = powers(BASE, size), powers(pow(BASE, -1, 2**64), size)
        self.total = np.zeros(size, np.uint64)
        np.cumsum(values * self.powers[:-1], out=self.total[1:])

    def __len__(self) -> int:
        return len(self.total) - 1

    def hashes(self, length: int) -> np.ndarray:
        """The hash of the run of ``length`` values at each place."""
        starts = len(self) - length + 1
        return mixed((self.total[length:] - self.total[:starts]) * self.inverse[:starts])

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the runs of ``length`` values at a and, further on, at b are equal."""
        total = self.total
        return (total[a + length] - total[a]) * self.powers[b - a] == total[b + length] - total[b]


def marks(values: RunningSum, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the leftmost smallest run of scale / 2 values in each window of ``scale`` values."""
    size = scale // 2
    hashes = values.hashes(size)
    bits = np.uint64(len(values).bit_length())
    least, reach, width = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64), 1, scale - size + 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[:reach - width], least[width - reach:])
    places = np.unique((least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64))
    return places, hashes[places]


def seeds(values: RunningSum, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances at which to look for runs with a period from ``scale`` to twice that.

    Equal marks closer together than half their own length lie in a stretch with a shorter
    period, in even steps. Such a row of marks is kept as one item, and two rows give each
    distance between them once. So rows are at least scale / 4 apart, and their
    number, unlike that of pairs, grows with the text alone.
    """
    places, hashes = marks(values, scale)
    order = np.argsort(hashes, kind="stable")
    places, hashes = places[order], hashes[order]
    same = hashes[1:] == hashes[:-1]
    if not same.any():
        return places[:0], places[:0]
    gap = np.diff(places)
    near = same & (gap <= scale // 4)
    value_starts = np.flatnonzero(np.concatenate([[True], ~same]))
    steps = np.gcd.reduceat(np.concatenate([[0], np.where(near, gap, 0)]), value_starts)
    row_starts = np.flatnonzero(np.concatenate([[True], ~near]))
    first, last = places[row_starts], places[np.concatenate([row_starts[1:] - 1, [len(places) - 1]])]
    value = np.searchsorted(value_starts, row_starts, side="right") - 1
    step = np.maximum(steps[value], 1)
    at, distance, ahead = [], [], 1
    while ahead < len(first):
        a = np.flatnonzero((value[:-ahead] == value[ahead:]) & (first[ahead:] - last[:-ahead] < 2 * scale))
        if not len(a):
            break
        b = a + ahead
        nearest = first[b] - last[a]
        skipped = np.maximum(0, -((nearest - scale) // step[a]))
        low, high = nearest + skipped * step[a], np.minimum(last[b] - first[a], 2 * scale - 1)
        times = np.maximum(0, (high - low) // step[a] + 1)
        which = np.repeat(np.arange(len(a)), times)
        lag = low[which] + (np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times)) * step[a][which]
        at.append(np.minimum(last[a][which], last[b][which] - lag))
        distance.append(lag)
        ahead += 1
    return (np.concatenate(at), np.concatenate(distance)) if at else (places[:0], places[:0])


def extended(values: RunningSum, at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Rows (start, end, period): the stretch around each place that repeats at its distance."""
    size = len(values)

    def reach(most: np.ndarray, matches) -> np.ndarray:
        """The largest number up to ``most`` for which ``matches`` holds, as it does for all smaller ones."""
        sure, over = np.zeros(len(at), np.int64), most + 1
        while (open_ := over - sure > 1).any():
            middle = np.where(open_, (sure + over) // 2, sure)
            fits = matches(middle)
            sure, over = np.where(open_ & fits, middle, sure), np.where(open_ & ~fits, middle, over)
        return sure

    right = reach(size - at - period, lambda n: values.equal(at, at + period, n))
    left = reach(at, lambda n: values.equal(at - n, at + period - n, n))
    return np.stack([at - left, at + right + period, period], axis=1)


def runs(values: np.ndarray, longest: int, shortest: int = SHORTEST) -> np.ndarray:
    """Rows (start, end, period), by start and period, of all runs in an array of hashes.

    A run is as long as it can be, holds its period at least twice and ``shortest`` values,
    and has no smaller period. ``longest`` is the length of the longest document.
    """
    found, scale, total = short_periods(values, shortest), FIRST_SCALE, RunningSum(values)
    while scale * 2 <= longest:
        at, period = seeds(total, scale)
        if len(at):
            found.append(extended(total, at, period))
        scale *= 2
    rows = np.concatenate([np.zeros((0, 3), np.int64), *found])
    length = rows[:, 1] - rows[:, 0]
    rows = rows[(length >= shortest) & (length >= 2 * rows[:, 2])]
    # A stretch found with a multiple of its period has the same ends; the smallest comes first.
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
    rows = rows[new]
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """The periodic runs of each text and the text with one period left of each.

    ``docs`` needs doc_id and text; other columns are ignored. Words are runs of anything but
    white space and numbered from 0. Returns one row per input row, repeated rows included:
    doc_id, runs (array of start, length and period, by start and then period) and
    collapsed, the words that no run contains after its first period, joined by single
    spaces. A null, empty or wordless text has no runs and an empty collapsed text.
    """
    kind = kind_of(docs, "doc_id")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", TEXT_AT_A_TIME):
                words = Words(rows.column("text"))
                values, first = separated(words)
                start, end, period = runs(values, int(np.diff(words.first).max(initial=0)), shortest).T
                doc = np.searchsorted(first, start, side="right") - 1
                dropped = np.zeros(len(values) + 1, np.int64)
                np.add.at(dropped, start + period, 1)
                np.add.at(dropped, end, -1)
                kept = np.delete(np.cumsum(dropped[:-1]) == 0, words.first + np.arange(len(words.first)))
                whole = np.logical_and.reduceat(np.append(kept, True), words.first[:-1]) | (np.diff(words.first) == 0)
                texts = []
                for k, text in enumerate(rows.column("text").to_pylist()):
                    own = (text or b"").split()
                    if not whole[k]:
                        own = compress(own, kept[words.first[k]:words.first[k + 1]].tolist())
                    texts.append(b" ".join(own))
                spans = pa.StructArray.from_arrays(
                    [pa.array(x.astype(np.int64)) for x in (start - first[doc], end - start, period)], names=["start", "length", "period"])
                bounds = np.searchsorted(doc, np.arange(rows.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds), spans), pa.array(texts, pa.binary())],
                    names=["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        found, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed binary").withColumn(
        "collapsed", F.col("collapsed").cast("string"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document, the number of its periodic runs, the longest of them, and digests of all runs and of the collapsed text.

    Of equally long runs the one that starts first counts, then the one with the smaller period.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    found = periodic_runs(docs).withColumn("best", best)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
