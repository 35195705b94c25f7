"""Exact search for least-squares bands over a bounded list of value bins.

A bin is a run of neighbouring distinct values with its rows, sum and sum of
squares. The total of squares is the same for every split, so the best split is
the one with the largest sum of S^2 / W over its bands (S: sum, W: rows of a
band). All numbers are integers: a quotient is kept with so many binary places
that two sums of quotients can only come out alike if they are equal.

Band limits at bin ends are compared directly. In the least-squares split every
row belongs to the nearest band mean, which bounds what a limit inside a bin can
gain over one at an end of the bin: with ``w`` rows over a width ``s``, and both
means at distance ``D`` from the point halfway between them, at most ``w * s * D``.
A bin end is ruled out when the best split through it, credited with these gains,
stays behind the best split known; a bin between two such ends holds no limit.

The best limit never moves down as the end of a band moves up, so each row of the
search narrows the next ones: n bins take about n log n steps per band.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from math import isqrt


@dataclass(frozen=True)
class Bin:
    """Rows of neighbouring values; sums are of offsets from the metric's minimum."""

    rows: int
    total: int
    squares: int
    low: int
    high: int
    distinct: int
    open: bool = True  # whether a band limit may lie inside

    def joined(self, other: Bin) -> Bin:
        return Bin(self.rows + other.rows, self.total + other.total,
                   self.squares + other.squares, self.low, other.high,
                   self.distinct + other.distinct, False)


@dataclass
class Found:
    """Outcome of one search: the best split at bin ends, and what may still beat it."""

    ends: list[int]                  # bins below each limit, the last one included
    cost: float                      # squared error of that split
    lower_bound: float               # no split has a smaller error
    bins: list[Bin]                  # bins for the next search, settled ones joined
    ranges: list[tuple[int, int]]    # where each limit but the last may lie

    @property
    def unsettled(self) -> list[int]:
        return [i for i, b in enumerate(self.bins) if b.open]


class _Search:
    def __init__(self, bins: list[Bin], bands: int, ranges: list[tuple[int, int]]):
        self.bins, self.bands = bins, bands
        self.rows, self.sums = [0], [0]
        for b in bins:
            self.rows.append(self.rows[-1] + b.rows)
            self.sums.append(self.sums[-1] + b.total)
        # unequal splits differ by at least 1 / rows^(2 * bands)
        self.places = 2 * bands * self.rows[-1].bit_length() + 32
        self.equal = 1 << 16
        self.squares = sum(b.squares for b in bins) << self.places
        limits = [-1] + [b.high for b in bins]
        self.windows = [[p for p, limit in enumerate(limits) if lo <= limit <= hi]
                        for lo, hi in ranges]

    def band(self, start: int, end: int) -> int:
        """S^2 / W of the bins from start up to end."""
        if start == end:
            return 0
        s = self.sums[end] - self.sums[start]
        return (s * s << self.places) // (self.rows[end] - self.rows[start])

    def step(self, known: dict[int, int], targets: list[int], up: bool) -> dict[int, int]:
        """Best sum at each target: a known sum plus the band between the two."""
        sources = list(known)
        rows, sums, places = self.rows, self.sums, self.places
        best: dict[int, int] = {}
        work = [(0, len(targets) - 1, 0, len(sources) - 1)]
        while work:
            first, last, left, right = work.pop()
            if first > last:
                continue
            middle = (first + last) // 2
            target = targets[middle]
            w, s = rows[target], sums[target]
            top, at = None, left if up else right
            for i in range(left, right + 1):
                source = sources[i]
                if source == target:
                    value = known[source]
                elif (source < target) == up:
                    d = s - sums[source]
                    value = known[source] + (d * d << places) // abs(w - rows[source])
                else:
                    continue
                if top is None or value > top:
                    top, at = value, i
            if top is not None:
                best[target] = top
            work.append((first, middle - 1, left, at))
            work.append((middle + 1, last, at, right))
        return {p: best[p] for p in targets if p in best}

    def above(self, credits: list[dict[int, int]] | None = None) -> list[dict[int, int]]:
        """Per limit and bin end: the best sum of the bands above it."""
        out = [{p: self.band(p, len(self.bins)) for p in self.windows[-1]}]
        for i in range(self.bands - 3, -1, -1):
            out.append(self.step(_credited(out[-1], credits, i + 1), self.windows[i], up=False))
        return out[::-1]

    def below(self, credits: list[dict[int, int]]) -> list[dict[int, int]]:
        """Per limit and bin end: the best sum of the bands below it."""
        out = [{p: self.band(0, p) for p in self.windows[0]}]
        for i in range(1, self.bands - 1):
            out.append(self.step(_credited(out[-1], credits, i - 1), self.windows[i], up=True))
        return out

    def smallest_best(self) -> tuple[int, list[int]]:
        """The best split at bin ends; among equal ones the smallest limits, lowest first."""
        rest = self.above()
        best = max(self.band(0, p) + v for p, v in rest[0].items())
        ends, start, spent = [], 0, 0
        for values in rest:
            end = next(p for p, v in values.items() if p >= start
                       and spent + self.band(start, p) + v >= best - self.equal)
            spent += self.band(start, end)
            ends.append(end)
            start = end
        return best, ends

    def inner_gains(self, best: int, ranges: list[tuple[int, int]]) -> list[dict[int, int]]:
        """Per limit and bin end: the most that a limit inside a neighbouring bin can gain."""
        cost = ((self.squares - best) >> self.places) + 1
        out = []
        for i, window in enumerate(self.windows):
            floor = ranges[i - 1][0] if i else 0
            ceiling = ranges[i + 1][1] if i + 1 < len(ranges) else self.bins[-1].high

            def gain(n: int) -> int:
                if not 0 <= n < len(self.bins) or not self.bins[n].open:
                    return 0
                b = self.bins[n]
                width = b.high - b.low
                # every row of the bin is nearly D away from its mean: w * (D - width)^2 <= cost
                reach = min(width + isqrt(cost // b.rows) + 1, b.high - floor, ceiling - b.low)
                return b.rows * width * max(reach, width) << self.places

            out.append({p: max(gain(p - 1), gain(p)) for p in window})
        return out


def _credited(values: dict[int, int], credits: list[dict[int, int]] | None, i: int) -> dict:
    return values if credits is None else {p: v + credits[i][p] for p, v in values.items()}


def search(bins: list[Bin], bands: int, ranges: list[tuple[int, int]]) -> Found:
    """Best split of the bins into ``bands`` bands, and the bins to look into next.

    ``ranges`` holds the range of each limit but the last, as an earlier search left it.
    """
    bins = [replace(b, open=b.open and b.distinct > 1) for b in bins]
    if bands == 1:
        one = _Search(bins, 1, [])
        cost = (one.squares - one.band(0, len(bins))) / (1 << one.places)
        return Found([len(bins)], cost, cost, [replace(b, open=False) for b in bins], [])
    task = _Search(bins, bands, ranges)
    best, ends = task.smallest_best()
    cost = (task.squares - best) / (1 << task.places)
    if not any(b.open for b in bins):
        return Found(ends + [len(bins)], cost, cost, bins, ranges)

    credits = task.inner_gains(best, ranges)
    below, above = task.below(credits), task.above(credits)
    alive, inside, new_ranges, bound = set(), set(), [], best
    for i, window in enumerate(task.windows):
        sums = {p: below[i][p] + above[i][p] + credits[i][p] for p in window
                if p in below[i] and p in above[i]}
        kept = [p for p, v in sums.items() if v >= best - task.equal]
        bound = max(bound, max(sums.values()))
        alive.update(kept)
        inside.update(n for p in kept for n in (p - 1, p) if 0 <= n < len(bins))
        lowest, highest = max(kept[0] - 1, 0), min(kept[-1], len(bins) - 1)
        new_ranges.append((bins[lowest - 1].high if lowest else -1, bins[highest].high))
    lower = max(task.squares - bound, 0) / (1 << task.places)

    settled: list[Bin] = []
    for n, b in enumerate(bins):
        b = replace(b, open=b.open and n in inside)
        if settled and n not in alive and not b.open and not settled[-1].open:
            settled[-1] = settled[-1].joined(b)
        else:
            settled.append(b)
    if not any(b.open for b in settled):
        # nothing inside a bin can win: the split found is the best of all
        lower = cost
    return Found(ends + [len(bins)], cost, lower, settled, new_ranges)
