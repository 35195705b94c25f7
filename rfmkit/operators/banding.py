"""Exact least-squares banding of one metric, run as Spark aggregation jobs.

For each metric the sorted distinct values are split into k contiguous bands
that minimise the total squared deviation of rows from their band mean (the
one-dimensional k-means optimum); among equal optima the smallest limits win.
A band's limit is its largest value.

How it scales: Spark first reduces the rows to (dimension, value, weight)
with a partial aggregate, so a value held by a third of all rows costs one
row. A metric with at most ``EXACT_VALUES`` distinct values is fetched value
by value. Otherwise Spark sums the values of about ``2 * BINS`` bins, the driver
rules out the bins that cannot hold a band limit (see
``rfmkit.operators.band_search``), and the next job looks into the others with
finer bins, until no bin is left that could. Each job returns a few thousand rows
at most, whatever the data, and settled bins are joined. All sums are exact
integers, so the answer does not depend on partitioning or on the range of values.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmkit.operators.band_search import Bin, search

# Most distinct values fetched one by one in one job of a metric.
EXACT_VALUES = 2048
# Bins that one job cuts the unsettled ranges of a metric into.
BINS = 1024
# A bin this many times less promising than the best one is left for a later job.
FAR_BEHIND = 32
# Rank accuracy of the first level's quantile edges (1 / accuracy of the values).
QUANTILE_ACCURACY = 10000


@dataclass
class BandFit:
    """Fitted bands of one metric, in integer value units."""

    dimension: str
    limits: list[int]
    weights: list[int]
    cost: float
    lower_bound: float
    exact: bool
    levels: int


@dataclass(frozen=True)
class Segment:
    """Values from ``start`` up to the next segment, in bins of ``width``; 0: not asked for."""

    start: int
    width: int


def distinct_weights(points: DataFrame) -> DataFrame:
    """(dimension, value, weight): rows per distinct value of each metric."""
    return points.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("weight"))


def _digits(number: str, count: int) -> dict[int, str]:
    """SQL of a number's 31-bit digits, each with its factor."""
    found = {}
    for k in range(count):
        rest = f"({number} div {1 << 31 * k})" if k else number
        found[1 << 31 * k] = f"({rest} % 2147483648)" if k < count - 1 else rest
    return found


def _sums(widest: int, rows: int) -> tuple[dict[int, str], dict[int, str]]:
    """SQL of the parts of a bin's sum of offsets and of its sum of squares, each with its factor.

    Plain integers where they cannot overflow, with squares in two digits if need be, else
    decimals over 31-bit digits.
    """
    if widest * widest * rows < 2 ** 63:
        return {1: "weight * offset"}, {1: "weight * offset * offset"}
    if max(widest, rows) < 2 ** 31:
        square = "(CAST(offset AS BIGINT) * CAST(offset AS BIGINT))"
        return ({1: "weight * CAST(offset AS BIGINT)"},
                {factor: f"weight * {digit}" for factor, digit in _digits(square, 2).items()})
    digits = _digits("offset", -(-widest.bit_length() // 31))

    def weighted(number: str) -> str:
        return f"CAST({number} AS DECIMAL(20,0)) * CAST(weight AS DECIMAL(18,0))"

    squares: dict[int, list[str]] = {}
    for f, one in digits.items():
        for g, other in digits.items():
            squares.setdefault(f * g, []).append(weighted(f"CAST({one} AS BIGINT) * CAST({other} AS BIGINT)"))
    return ({f: weighted(digit) for f, digit in digits.items()},
            {f: " + ".join(terms) for f, terms in squares.items()})


def exact_sums(widest: int, rows: int) -> tuple[list[Column], tuple[list[int], list[int]]]:
    """Aggregates totals and squares over the columns offset and weight, and the factors of their parts.

    Offsets are from 0 to ``widest``, and there are at most ``rows`` of them.
    """
    sums = _sums(widest, rows)
    return [F.array(*[F.expr(f"sum({sql})") for sql in parts.values()]).alias(name)
            for parts, name in zip(sums, ("totals", "squares"))], ([*sums[0]], [*sums[1]])


def sum_bins(rows: DataFrame, keys: list[str], halvings: int, widest: int,
             most_rows: int) -> tuple[DataFrame, tuple[list[int], list[int]]]:
    """Sums of the values in each bin, and the factors of their parts.

    ``rows`` has value, weight, the ``keys`` and the arrays starts and widths of segments,
    with ``place`` where its own segments begin. Each row finds its segment by a binary
    search, written as one column per halving.
    """
    for i in reversed(range(halvings)):
        rows = rows.withColumn("place", F.expr(
            f"place + IF(value >= get(starts, place + {1 << i}), {1 << i}, 0)"))
    rows = rows.selectExpr(*keys, "value", "weight", "place", "value - starts[place] AS past",
                           "widths[place] AS width")
    rows = rows.selectExpr(
        *keys, "value", "weight", "place", "IF(width = 0, 0, past - past % greatest(width, 1)) AS part",
        "IF(width = 0, 0, past % greatest(width, 1)) AS offset")
    parts, factors = exact_sums(widest, most_rows)
    sums = rows.groupBy(*keys, "place", "part").agg(
        F.sum("weight").alias("rows"), *parts, F.min("value").alias("low"), F.max("value").alias("high"),
        F.count(F.lit(1)).alias("distinct"))
    return sums, factors


def to_bin(r, segment: Segment, origin: int, factors: tuple[list[int], list[int]]) -> Bin:
    """One row of ``sum_bins`` with its sums taken from the metric's smallest value."""
    base = segment.start + int(r["part"]) - origin
    n = int(r["rows"])
    s, ss = (sum(f * int(v) for f, v in zip(own, r[name])) for own, name in zip(factors, ("totals", "squares")))
    return Bin(n, s + n * base, ss + 2 * base * s + n * base * base,
               int(r["low"]) - origin, int(r["high"]) - origin, int(r["distinct"]))


def _bin_values(distinct: DataFrame, asked: dict[str, list[Segment]], tops: dict[str, int],
                origins: dict[str, int], rows: int, widest: int) -> dict[str, list[Bin]]:
    """Bins of the asked segments of every metric; one Spark job.

    The segments of all metrics are laid end to end.
    """
    dims = sorted(asked)
    halvings = max(len(s) - 1 for s in asked.values()).bit_length()
    size = 1 << halvings
    # the last segment fills up its metric's share
    table = [s for d in dims for s in asked[d] + asked[d][-1:] * (size - len(asked[d]))]
    kind = distinct.schema["value"].dataType.simpleString()
    in_range = F.lit(False)
    place = F.lit(None).cast("int")

    def array(numbers: list[int]):
        return F.split(F.lit(",".join(map(str, numbers))), ",").cast(f"array<{kind}>")

    for i, d in enumerate(dims):
        mine = F.col("dimension") == d
        # lets Spark skip cached batches that lie outside
        in_range |= mine & F.col("value").between(
            F.lit(str(asked[d][0].start)).cast(kind), F.lit(str(tops[d])).cast(kind))
        place = F.when(mine, i * size).otherwise(place)
    found = distinct.where(in_range).select(
        "value", "weight", place.alias("place"),
        array([s.start for s in table]).alias("starts"),
        array([s.width for s in table]).alias("widths"))
    sums, factors = sum_bins(found, [], halvings, widest, rows)
    out: dict[str, list[Bin]] = {d: [] for d in dims}
    for r in sums.collect():
        segment, dim = table[r["place"]], dims[r["place"] // size]
        if segment.width:
            out[dim].append(to_bin(r, segment, origins[dim], factors))
    return out


def fit_band_counts(points: DataFrame, band_counts: list[int], tolerance: float | None = None,
                    dimensions: list[str] | None = None) -> dict[str, dict[int, BandFit]]:
    """The least-squares fits of each dimension for several numbers of bands, found in the same jobs.

    Fits are keyed by their number of bands, which is no larger than that of distinct values.
    Otherwise as ``fit_bands``.
    """
    if min(band_counts) < 1:
        raise ValueError("the number of bands must be at least 1")
    # Sorted within partitions so that cached batches have narrow value ranges.
    distinct = (distinct_weights(points).sortWithinPartitions("dimension", "value")
                .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        return _fit(distinct, band_counts, tolerance, dimensions)
    finally:
        distinct.unpersist()


def fit_bands(points: DataFrame, k: int = 5, tolerance: float | None = None,
              dimensions: list[str] | None = None) -> dict[str, BandFit]:
    """Fit k least-squares bands per dimension of (dimension, value) rows.

    ``points`` holds one row per input row and metric, values as integers (bigint, or
    decimal without places for larger ones) and no NULLs. With ``tolerance`` set,
    refinement stops as soon as the best split found is provably within that fraction of the
    optimum. Raises ValueError for a dimension without any value.
    """
    fits = fit_band_counts(points, [k], tolerance, dimensions)
    return {dim: fit for dim, found in fits.items() for fit in found.values()}


def _common(bins: list[Bin], searches: list[list[Bin]]) -> list[Bin]:
    """The bins joined as far as all searches have joined them, and open where one of them needs it."""
    ends = {b.high for found in searches for b in found}
    wanted = {b.low for found in searches for b in found if b.open}
    out: list[Bin] = []
    for b in bins:
        b = replace(b, open=b.low in wanted)
        if out and out[-1].high not in ends:
            out[-1] = out[-1].joined(b)
        else:
            out.append(b)
    return out


class Metric:
    """Progress of one metric's fits: its bins so far and where limits may lie, per number of bands."""

    def __init__(self, dim: str, summary, band_counts: list[int]):
        self.dim, self.origin = dim, int(summary["low"])
        self.span = int(summary["high"]) - self.origin
        self.pending = {k: [(-1, self.span)] * (k - 1)
                        for k in {min(k, summary["distinct"]) for k in band_counts}}
        self.fits: dict[int, BandFit] = {}
        self.bins: list[Bin] = []
        self.asked: list[Bin] = []
        self.levels = 0
        width = self.span // BINS + 1
        if summary["distinct"] <= EXACT_VALUES:
            self.segments, self.widest = [Segment(self.origin, 1)], 1
        else:
            # Quantile edges resolve the bulk of the values, even ones keep outliers apart.
            starts = {self.origin + i * width for i in range(BINS)} | set(map(int, summary["cuts"]))
            self.segments = [Segment(s, width) for s in sorted(starts)]
            self.widest = width
        self.top = int(summary["high"])

    def look_into(self) -> None:
        """Ask for finer bins where a limit may lie.

        A limit inside a bin can gain the more, the more rows and width the bin has.
        Bins far behind the first in that wait: finer cuts of the first settle many of them.
        """
        unsettled = sorted((b for b in self.bins if b.open),
                           key=lambda b: (-b.rows * (b.high - b.low), b.low))
        first = unsettled[0].rows * (unsettled[0].high - unsettled[0].low)
        self.asked = sorted((b for b in unsettled[:max(BINS // 2, 1)]
                             if b.rows * (b.high - b.low) * FAR_BEHIND >= first),
                            key=lambda b: b.low)
        parts = max(BINS // len(self.asked), 2)
        each_value = sum(b.distinct for b in self.asked) <= EXACT_VALUES
        self.segments, self.widest = [], 1
        for b in self.asked:
            width = 1 if each_value or b.distinct <= parts else (b.high - b.low) // parts + 1
            self.widest = max(self.widest, width)
            self.segments += [Segment(self.origin + b.low, width),
                              Segment(self.origin + b.high + 1, 0)]
        # a segment that starts where the one before it ends takes its place
        self.segments = [s for s, after in zip(self.segments, self.segments[1:] + [None])
                         if after is None or after.start > s.start]
        self.top = self.origin + self.asked[-1].high

    def take(self, finer: list[Bin], tolerance: float | None = None) -> bool:
        """Search again with the finer bins; whether all fits are settled."""
        self.levels += 1
        replaced = {b.low for b in self.asked}
        bins = sorted([b for b in self.bins if b.low not in replaced] + finer,
                      key=lambda b: b.low)
        searches = []
        for bands, ranges in list(self.pending.items()):
            found = search(bins, bands, ranges)
            exact = not found.unsettled
            near = (tolerance is not None and len(bins) >= bands
                    and found.cost <= (1 + tolerance) * found.lower_bound)
            if not exact and not near:
                self.pending[bands] = found.ranges
                searches.append(found.bins)
                continue
            del self.pending[bands]
            starts = [0] + found.ends[:-1]
            self.fits[bands] = BandFit(
                self.dim, [bins[e - 1].high + self.origin for e in found.ends],
                [sum(b.rows for b in bins[s:e]) for s, e in zip(starts, found.ends)],
                found.cost, found.lower_bound, exact, self.levels)
        if searches:
            self.bins = _common(bins, searches)
            self.look_into()
        return not searches


def summarized(distinct: DataFrame) -> DataFrame:
    """Size and range of each metric, and approximate quantiles of its distinct values.

    The quantiles become the first level's bin edges.
    """
    fractions = ", ".join(repr(i / BINS) for i in range(1, BINS))
    return distinct.groupBy("dimension").agg(
        F.count(F.lit(1)).alias("distinct"), F.min("value").alias("low"),
        F.max("value").alias("high"), F.sum("weight").alias("rows"),
        F.expr(f"percentile_approx(value, array({fractions}), {QUANTILE_ACCURACY})").alias("cuts"))


def _fit(distinct: DataFrame, band_counts: list[int], tolerance: float | None,
         dimensions: list[str] | None) -> dict[str, dict[int, BandFit]]:
    summary = {r["dimension"]: r for r in summarized(distinct).collect()}
    dims = dimensions if dimensions is not None else sorted(summary)
    for dim in dims:
        if dim not in summary:
            raise ValueError(f"cannot fit bands for '{dim}': the metric has no value")
    origins = {d: int(summary[d]["low"]) for d in dims}
    rows = max((summary[d]["rows"] for d in dims), default=0)
    metrics = {d: Metric(d, summary[d], band_counts) for d in dims}
    pending = dict(metrics)
    while pending:
        binned = _bin_values(distinct, {d: m.segments for d, m in pending.items()},
                             {d: m.top for d, m in pending.items()}, origins, rows,
                             max(m.widest for m in pending.values()))
        pending = {d: m for d, m in pending.items() if not m.take(binned[d], tolerance)}
    return {d: m.fits for d, m in metrics.items()}


def to_decimal(value: int, scale: int) -> Decimal:
    """An integer value unit back to its decimal value."""
    return Decimal(value).scaleb(-scale)
