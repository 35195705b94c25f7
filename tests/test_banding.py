"""Exactness of the distributed least-squares band fit."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import types as T

from rfmkit.operators import banding
from rfmkit.operators.band_search import Bin, search
from rfmkit.operators.banding import fit_bands
from tests.helpers import brute_bands

POINT_SCHEMA = T.StructType([T.StructField("dimension", T.StringType()),
                             T.StructField("value", T.LongType())])


def _fit(spark, values, k=5, dim="m"):
    df = spark.createDataFrame([(dim, int(v)) for v in values], POINT_SCHEMA)
    return fit_bands(df, k=k)[dim]


CASES = {
    "ten_accounts_money": [10000, 15050, 12025, 200000, 205075, 100000, 400000, 405099,
                           300000, 402000],
    "few_values": [1, 1, 2, 2, 9, 9],
    "outlier": list(range(1, 2001)) + [10 ** 12],
    "ties": [1, 2, 3, 4, 5, 6, 7, 8],
    "heavy_value": [5] * 300 + list(range(0, 100, 3)) + [1000, 1001, 5000],
    "negative": [-500, -499, -10, 0, 0, 0, 1, 2, 700, 701, 702, 10 ** 9],
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_brute_force(spark, name):
    values = CASES[name]
    if len(set(values)) > 120:
        pytest.skip("brute force too slow")
    fit = _fit(spark, values)
    cost, limits = brute_bands(values, 5)
    assert fit.limits == limits
    assert fit.cost == pytest.approx(float(cost), rel=1e-9, abs=1e-9)
    assert sum(fit.weights) == len(values)


def test_outlier_alone_in_top_band(spark):
    fit = _fit(spark, CASES["outlier"])
    assert fit.limits[-1] == 10 ** 12 and fit.weights[-1] == 1
    assert len(fit.limits) == 5


def _shaped(seed):
    rng = random.Random(seed)
    shape = seed % 5
    if shape == 0:
        return [rng.randint(0, 60) for _ in range(70)]
    if shape == 1:
        return [int(rng.expovariate(0.05)) for _ in range(60)] + [rng.randint(10 ** 6, 10 ** 7)]
    if shape == 2:
        return [rng.choice([3, 3, 3, 17, 40]) + rng.randint(0, 4) for _ in range(50)]
    if shape == 3:
        # several tight groups far apart: whole bands inside one coarse bin
        return [c + rng.randint(0, 2) for c in (0, 5, 9, 1000, 1003, 5000) for _ in range(8)]
    return [rng.randint(0, 3) * 100 + rng.randint(0, 9) for _ in range(80)] + [7] * 40


@pytest.mark.parametrize("seed", range(20))
def test_refinement_path_is_exact(spark, monkeypatch, seed):
    """Force histogram bins and pruning on small data; answer must stay exact."""
    monkeypatch.setattr(banding, "EXACT_VALUES", 6)
    monkeypatch.setattr(banding, "BINS", 4)
    values = _shaped(seed)
    fit = _fit(spark, values)
    cost, limits = brute_bands(values, 5)
    assert fit.exact
    assert fit.limits == limits
    assert fit.levels >= 2 or len(set(values)) <= 6


def _bin(points, origin):
    return Bin(sum(n for _, n in points), sum((v - origin) * n for v, n in points),
               sum((v - origin) ** 2 * n for v, n in points),
               points[0][0] - origin, points[-1][0] - origin, len(points))


@pytest.mark.parametrize("parts", [2, 3, 5])
@pytest.mark.parametrize("seed", range(40))
def test_search_settles_on_the_best_split(seed, parts):
    """From one bin over all values, cutting up only the bins that the search leaves open."""
    values = _shaped(seed)
    points = sorted(Counter(values).items())
    origin = points[0][0]
    bins, ranges = [_bin(points, origin)], [(-1, points[-1][0] - origin)] * 4
    while True:
        found = search(bins, 5, ranges)
        if not found.unsettled:
            break
        finer = []
        for b in found.bins:
            inside = [p for p in points if b.low <= p[0] - origin <= b.high]
            size = -(-len(inside) // parts)
            finer += ([_bin(inside[i:i + size], origin) for i in range(0, len(inside), size)]
                      if b.open else [b])
        bins, ranges = finer, found.ranges
    _cost, limits = brute_bands(values, 5)
    assert [bins[e - 1].high + origin for e in found.ends] == limits


def test_tolerance_stops_early_within_bound(spark, monkeypatch):
    monkeypatch.setattr(banding, "EXACT_VALUES", 8)
    monkeypatch.setattr(banding, "BINS", 16)
    rng = random.Random(3)
    values = [rng.randint(0, 5000) for _ in range(300)]
    approx = _fit(spark, values)
    cost, _ = brute_bands(values, 5) if len(set(values)) <= 120 else (None, None)
    df = spark.createDataFrame([("m", v) for v in values], POINT_SCHEMA)
    loose = fit_bands(df, k=5, tolerance=0.01)["m"]
    assert loose.cost <= 1.01 * approx.cost + 1e-9
    assert sum(loose.weights) == len(values)
    assert loose.limits == sorted(loose.limits) and set(loose.limits) <= set(values)


def test_k_larger_than_distinct_values(spark):
    fit = _fit(spark, [4, 4, 8])
    assert fit.limits == [4, 8] and fit.weights == [2, 1]


def test_single_value(spark):
    fit = _fit(spark, [7, 7, 7])
    assert fit.limits == [7] and fit.weights == [3]


def test_empty_metric_raises(spark):
    df = spark.createDataFrame([], POINT_SCHEMA)
    with pytest.raises(ValueError, match="no value"):
        fit_bands(df, k=5, dimensions=["m"])


def test_partitioning_does_not_change_answer(spark):
    rng = random.Random(11)
    values = [rng.randint(0, 10 ** 6) for _ in range(400)]
    df = spark.createDataFrame([("m", v) for v in values], POINT_SCHEMA)
    one = fit_bands(df.coalesce(1), k=5)["m"]
    many = fit_bands(df.repartition(7), k=5)["m"]
    assert one.limits == many.limits and one.weights == many.weights


def test_values_beyond_double_precision(spark, monkeypatch):
    monkeypatch.setattr(banding, "EXACT_VALUES", 6)
    monkeypatch.setattr(banding, "BINS", 4)
    big = 2 ** 60
    values = [big + i for i in (0, 1, 2, 3, 10, 11, 12, 500, 501, 9000, 9001, 9002, 40000)]
    fit = _fit(spark, values)
    _cost, limits = brute_bands(values, 5)
    assert fit.limits == limits
    assert sum(fit.weights) == len(values)


def test_range_beyond_double_precision(spark, monkeypatch):
    values = [-10 ** 18, 5, 6, 7, 2 ** 59, 2 ** 59 + 1, 2 ** 59 + 2, 10 ** 18]
    _cost, limits = brute_bands(values, 5)
    assert _fit(spark, values).limits == limits
    monkeypatch.setattr(banding, "EXACT_VALUES", 2)
    monkeypatch.setattr(banding, "BINS", 4)
    assert _fit(spark, values).limits == limits


def test_only_equal_costs_are_ties(spark):
    """Two splits whose errors differ by far less than a double can show."""
    unit = 10 ** 13
    values = [0, unit - 1, 2 * unit, 10 * unit, 20 * unit, 30 * unit]
    assert _fit(spark, values).limits == [unit - 1] + values[2:]


def test_many_distinct_values(spark):
    """Even bands of consecutive numbers, found without fetching every value."""
    points = spark.range(2_000_000).selectExpr("'m' AS dimension", "id AS value")
    fit = fit_bands(points)["m"]
    assert fit.exact
    assert fit.limits == [399_999, 799_999, 1_199_999, 1_599_999, 1_999_999]
