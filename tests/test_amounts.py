"""Reports and forecasts of amounts on small tables."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from rfmkit.operators.running import with_running_totals
from rfmkit.plans import amount_jobs
from tests.test_histories import tickets


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_of_a_group_spread_over_many_ranges(spark, descending):
    rng = random.Random(4)
    rows = [(None if k % 50 == 0 else "hot" if k % 3 else f"g{k % 11}", k, rng.choice([None, 1, 5, -2])) for k in range(3000)]
    rng.shuffle(rows)
    expected, sums, totals = {}, {}, {}
    for group, at, x in sorted(rows, key=lambda row: row[1], reverse=descending):
        sums[group] = totals[group] = sums.get(group, 0) + (x or 0)
        expected[at] = sums[group]
    found = with_running_totals(spark.createDataFrame(rows, "g string, at int, x long"), "at", ["x"], ["g"], descending).collect()
    assert {r["at"]: r.running_x for r in found} == expected and len(found) == len(rows)
    assert {r.g: r.total_x for r in found} == totals


def paid(spark, folder, rows):
    """A tickets table from (account_id, amount), with one ticket delivered twice."""
    made = [(k, account, "2024-01-01", "2024-01-02", amount) for k, (account, amount) in enumerate(rows)]
    tickets(spark, made + made[:1]).write.parquet(str(folder / "tickets.parquet"))
    return str(folder)


def test_outliers_are_compared_with_the_smaller_middle_size(spark, tmp_path):
    folder = paid(spark, tmp_path, [(1, "5"), (1, "7"), (1, "-900"), (1, "0"), (2, "5"), (2, "900"), (3, "10000"), (4, "1"), (4, "100"), (5, "0"), (5, None), (None, "1")])
    found = amount_jobs.ticket_amount_outliers(spark, folder).collect()
    assert {(r.account_id, r.amount, r.usual_size) for r in found} == {(1, -900, 7), (2, 900, 5)}
    assert {r.account_id for r in amount_jobs.ticket_amount_outliers(spark, folder, Decimal("99.99")).collect()} == {1, 2, 4}


def test_equal_amounts_share_a_rank(spark, tmp_path):
    folder = paid(spark, tmp_path, [(1, "20"), (2, "50"), (3, "15"), (3, "5"), (4, "10"), (5, "-3"), (6, None), (7, "0"), (None, "99")])
    found = amount_jobs.revenue_concentration(spark, folder).collect()
    assert {r.account_id: (r.rank, r.running_amount, r.revenue_share) for r in found} == {
        2: (1, 50, 0.5), 1: (2, 90, 0.9), 3: (2, 90, 0.9), 4: (4, 100, 1.0)}


def test_no_tickets_give_empty_reports(spark, tmp_path):
    tickets(spark, []).write.parquet(str(tmp_path / "tickets.parquet"))
    assert amount_jobs.ticket_amount_outliers(spark, str(tmp_path)).count() == 0
    assert amount_jobs.revenue_concentration(spark, str(tmp_path)).count() == 0
