"""Plan shape: scoring is one projection; scans read only what they need."""

from __future__ import annotations

from rfmkit.functions.dates import yyyymmdd
from rfmkit.operators.scoring import fit_rfm
from rfmkit.operators.summary import summarize_tickets
from rfmkit.sources.tables import read_account_totals, read_tickets


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_has_no_shuffle_join_or_python(spark, sf_small):
    totals = read_account_totals(spark, sf_small)
    model = fit_rfm(totals)
    plan = _plan(model.transform(totals.withColumn("date_key", yyyymmdd("last_date"))))
    for word in ("Exchange", "Join", "BatchEvalPython", "ArrowEvalPython"):
        assert word not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_summary_reads_only_needed_ticket_columns(spark, sf_small):
    plan = _plan(summarize_tickets(read_tickets(spark, sf_small)))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "note" not in scan and "channel" not in scan and "loaded_at" not in scan


def test_filter_reaches_the_scan(spark, sf_small):
    from pyspark.sql import functions as F
    df = read_account_totals(spark, sf_small).where(F.col("account_id") == 42)
    scan = [line for line in _plan(df).splitlines() if "FileScan" in line][0]
    assert "PushedFilters: [IsNotNull(account_id), EqualTo(account_id,42)]" in scan
