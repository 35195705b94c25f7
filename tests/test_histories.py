"""Scores over time, published tables, band reports and forecasts on small tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rfmkit.operators.banding import exact_sums, fit_bands
from rfmkit.operators.group_banding import fit_groups
from rfmkit.operators.scoring import score_summary
from rfmkit.operators.versions import PublishedTable
from rfmkit.operators.writeback import stored
from rfmkit.plans import fit_jobs, history_jobs, lookup_jobs
from tests.conftest import data_root
from tests.helpers import accounts, brute_bands

UTC = dt.timezone.utc


def tickets(spark, rows):
    """(ticket_id, account_id, 'YYYY-MM-DD' issued, 'YYYY-MM-DD' loaded, amount) as a tickets table."""
    day = lambda text: dt.datetime.fromisoformat(text).replace(tzinfo=UTC)
    return spark.createDataFrame(
        [(t, a, day(issued), day(loaded), amount if amount is None else Decimal(amount), None, None) for t, a, issued, loaded, amount in rows],
        "ticket_id long, account_id long, ticket_ts timestamp, loaded_at timestamp, amount decimal(18,2), channel string, note string")


def test_groups_are_fitted_as_each_alone(spark):
    points = spark.range(9000).selectExpr("'wide' AS dimension", "pmod(xxhash64(id), 5000000) AS value").union(
        spark.range(300).selectExpr("concat('g', id % 7)", "id * id % 101")).union(spark.createDataFrame([("one", 5), ("one", 5)], "d string, v long"))
    expected = {dim: fit.limits for dim, fit in fit_bands(points).items()}
    assert {r.dimension: r.limits for r in fit_groups(points).collect()} == expected
    scaled = points.selectExpr("dimension", "CAST(value * CAST(10000000000000000 AS DECIMAL(18,0)) AS DECIMAL(38,0)) AS value")
    assert {r.dimension: [int(x) for x in r.limits] for r in fit_groups(scaled).collect()} == {
        dim: [x * 10**16 for x in limits] for dim, limits in expected.items()}
    assert fit_groups(points.limit(0)).count() == 0


def test_amounts_of_any_size_are_scored_and_missing_ones_are_not(spark):
    amounts = [10**17, 3 * 10**17, -10**20, 10**24, 10**24 + 1, 5]
    rows = spark.createDataFrame([(k, dt.date(2024, 1, k + 1), k, Decimal(a)) for k, a in enumerate(amounts)],
                                 "account_id long, last_date date, num_tickets long, amount decimal(28,2)")
    _, limits = brute_bands(amounts, 5)
    found = {r.account_id: r.m_score for r in score_summary(rows).collect()}
    assert found == {k: sum(limit < a for limit in limits) + 1 for k, a in enumerate(amounts)}
    none = score_summary(rows.withColumn("amount", F.lit(None).cast("decimal(28,2)"))).collect()
    assert {(r.m_score, r.r_score is None, r.f_score is None) for r in none} == {(None, False, False)}


def test_a_published_table_changes_as_a_whole_or_by_parts(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path / "t"))
    rows = lambda *pairs: spark.createDataFrame(pairs, "part string, x int")
    assert table.publish(rows(("a", 1), ("b", 2)), part="part") == 0
    assert table.publish(rows(("b", 3), ("c", 4)), part="part") == 1
    values = lambda frame: sorted(r.x for r in frame.collect())
    assert values(table.read_parts()) == [1, 3, 4]
    assert values(table.read_parts(["b"])) == [3]
    # A run that stopped before its end leaves a folder without a marker.
    rows(("a", 9)).write.partitionBy("part").parquet(str(tmp_path / "t" / "v00002-stopped"))
    assert values(table.read_parts()) == [1, 3, 4]
    assert table.publish(rows(("a", 7)), version=1) == 1
    assert values(table.read()) == [3, 4]


def test_months_are_scored_without_moving_their_rows(spark):
    # Made-up tickets; account 2 has none in February and March.
    rows = [(1, 1, "2024-01-05", "2024-01-05", "5"), (2, 2, "2024-01-31", "2024-02-01", None), (3, 1, "2024-03-01", "2024-03-01", "7"), (4, 2, "2024-04-01", "2024-04-01", "1")]
    summaries = stored(history_jobs.running_summaries(tickets(spark, rows)), "summaries")
    found = history_jobs.score_by_month(summaries)
    plan = found._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0]
    assert "Window" not in plan and "Exchange hashpartitioning" not in plan
    assert {(r.month, r.account_id): (str(r.month_end), str(r.last_date), r.num_tickets, r.amount, r.r_score, r.f_score, r.m_score) for r in found.collect()} == {
        ("2024-01", 1): ("2024-01-31", "2024-01-05", 1, 5, 1, 1, 1), ("2024-01", 2): ("2024-01-31", "2024-01-31", 1, None, 2, 1, None),
        ("2024-02", 1): ("2024-02-29", "2024-01-05", 1, 5, 1, 1, 1), ("2024-02", 2): ("2024-02-29", "2024-01-31", 1, None, 2, 1, None),
        ("2024-03", 1): ("2024-03-31", "2024-03-01", 2, 12, 2, 2, 1), ("2024-03", 2): ("2024-03-31", "2024-01-31", 1, None, 1, 1, None),
        ("2024-04", 1): ("2024-04-30", "2024-03-01", 2, 12, 1, 1, 2), ("2024-04", 2): ("2024-04-30", "2024-04-01", 2, 1, 2, 1, 1)}


def test_squares_of_wide_bins_are_summed_as_integers(spark):
    offsets, weight = [0, 1, 2**31 - 2, 2**30 + 12345, 46341], 400_000
    columns, factors = exact_sums(2**31 - 2, len(offsets) * weight)
    rows = spark.createDataFrame([(x, weight) for x in offsets], "offset long, weight long").agg(*columns)
    assert {f.dataType.elementType.simpleString() for f in rows.schema} == {"bigint"}
    sums = [sum(f * int(x) for f, x in zip(own, found)) for own, found in zip(factors, rows.first())]
    assert sums == [weight * sum(offsets), weight * sum(x * x for x in offsets)]


def test_a_rerun_of_the_history_replaces_months(spark, tmp_path):
    base, root = os.path.join(data_root(), "sf0.001"), str(tmp_path / "months")
    first = history_jobs.rfm_scores_by_month(spark, base, root).count()
    assert history_jobs.rfm_scores_by_month(spark, base, root).count() == first
    one = history_jobs.read_months(spark, root, ["2021-02"])
    assert {r.month_end for r in one.select("month_end").distinct().collect()} == {dt.date(2021, 2, 28)}


def test_a_scoring_run_can_be_stopped_and_repeated(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "runs")
    first = tickets(spark, [(1, 1, "2024-01-01", "2024-01-02", "5"), (2, 2, "2024-01-05", "2024-01-05", "7"), (3, 3, "2024-01-05", "2024-01-05", "7")])
    second = tickets(spark, [(1, 1, "2024-01-01", "2024-01-02", "5"), (4, 4, "2024-02-01", "2024-02-01", None), (5, 2, "2024-02-01", "2024-02-01", "90")])
    assert {r.change for r in history_jobs.scoring_run(spark, root, first, 0).collect()} == {"new"}
    with monkeypatch.context() as stop, pytest.raises(KeyboardInterrupt):
        stop.setattr(history_jobs, "score_summary", lambda summary: (_ for _ in ()).throw(KeyboardInterrupt))
        history_jobs.scoring_run(spark, root, second, 1)
    assert history_jobs.current_scores(spark, root).count() == 3  # readers still see the old scores
    rows = lambda: sorted(tuple(r) for r in history_jobs.scoring_run(spark, root, second, 1).collect())
    found = rows()
    assert [(r[0], r[1]) for r in found] == [(2, "changed"), (4, "new")]
    assert rows() == found and history_jobs.current_scores(spark, root).count() == 4
    with pytest.raises(ValueError, match="not the next"):
        history_jobs.scoring_run(spark, root, second, 5)


def test_a_summary_as_of_a_moment_knows_nothing_later(spark):
    rows = [(1, 1, "2024-01-01", "2024-01-02", "5"), (2, 1, "2023-12-01", "2024-03-02", None), (3, 1, "2024-03-01", "2024-03-02", "7"), (4, 1, "2024-06-01", "2024-06-02", "9")]
    moments = [(1, dt.datetime(2024, m, 2, tzinfo=UTC)) for m in (1, 2, 3, 3, 7)] + [(1, dt.datetime(2024, 1, 1, tzinfo=UTC)), (2, dt.datetime(2024, 1, 1, tzinfo=UTC))]
    asked = spark.createDataFrame(moments, "account_id long, moment timestamp")
    found = {(r.account_id, r.moment.month, r.moment.day): (str(r.last_date), r.num_tickets, r.amount) for r in history_jobs.summaries_as_of(asked, tickets(spark, rows)).collect()}
    assert found == {(1, 1, 1): ("None", 0, None), (1, 1, 2): ("2024-01-01", 1, 5), (1, 2, 2): ("2024-01-01", 1, 5), (1, 3, 2): ("2024-03-01", 3, 12),
                     (1, 7, 2): ("2024-06-01", 4, 21), (2, 1, 1): ("None", 0, None)}


def test_predictions_write_nothing(spark):
    base, root = os.path.join(data_root(), "sf0.001"), spark.sparkContext.getCheckpointDir()
    folder = os.path.dirname(root.removeprefix("file:").rstrip("/"))
    files = lambda: sum(len(names) for _, _, names in os.walk(folder))
    before = files()
    assert lookup_jobs.predict_rfm(spark, base).count() > 0
    assert files() == before


@pytest.fixture
def small_totals(spark, tmp_path):
    values = [(1, "2024-01-01", 1, "1.50"), (2, "2024-01-05", 3, "7.25"), (3, "2024-02-01", 3, "9"), (4, None, 10, "-4"), (4, "2024-02-01", 11, "1000000"), (5, "2023-01-01", 30, None)]
    accounts(spark, values).write.parquet(str(tmp_path / "account_totals.parquet"))
    limits = {"recency": [20230601, 20240110], "frequency": [2, 5, 8], "monetary": [0, 8]}
    spark.createDataFrame([(7, dim, k + 1, Decimal(x), dt.datetime(2024, 1, 1)) for dim, own in limits.items() for k, x in enumerate(own)],
                          "model_id long, dimension string, score int, upper_limit decimal(28,2), fitted_at timestamp").write.parquet(
        str(tmp_path / "cut_points.parquet"))
    points = {"recency": [20240101, 20240105, 20240201, 20240201, 20230101], "frequency": [1, 3, 3, 10, 11, 30], "monetary": [150, 725, 900, -400, 100000000]}
    return str(tmp_path), points, {dim: [x * (100 if dim == "monetary" else 1) for x in own] for dim, own in limits.items()}


def test_errors_for_every_number_of_bands(spark, small_totals):
    folder, points, _ = small_totals
    expected = {(dim, k): float(brute_bands(values, k)[0]) / (10_000 if dim == "monetary" else 1)
                for dim, values in points.items() for k in range(1, len(set(values)) + 1)}
    found = fit_jobs.band_count_analysis(spark, folder).collect()
    assert {(r.dimension, r.bands): r.squared_error for r in found} == pytest.approx(expected)
    assert all(r.squared_error == 0 and r.explained == 1 for r in found if r.bands == len(set(points[r.dimension])))


def test_errors_of_a_saved_model(spark, small_totals):
    folder, points, limits = small_totals
    for r in fit_jobs.saved_model_fit(spark, folder).collect():
        values, own = points[r.dimension], limits[r.dimension]
        bands = [[v for v in values if min(sum(x < v for x in own), len(own) - 1) == k] for k in range(len(own))]
        error = sum(float(brute_bands(band, 1)[0]) for band in bands if band) / (10_000 if r.dimension == "monetary" else 1)
        best = float(brute_bands(values, len(own))[0]) / (10_000 if r.dimension == "monetary" else 1)
        assert (r.model_id, r.accounts, r.above_top) == (7, len(values), sum(v > own[-1] for v in values))
        assert (r.squared_error, r.best_squared_error, r.error_ratio) == pytest.approx((error, best, error / best))
