"""Streams and merges that are started again on the folder of an earlier run."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from rfmkit.functions.ids import well_formed
from rfmkit.plans import lookup_jobs
from rfmkit.session import new_work_path
from rfmkit.streaming import lookup_stream, score_stream, summary_stream


def rows(frame):
    return sorted(frame.collect(), key=str)


@pytest.mark.parametrize("stream", [
    summary_stream.streaming_account_summary, score_stream.streaming_rfm_scores, lookup_stream.streaming_lookup_scores])
def test_a_stream_started_again_counts_nothing_twice(spark, sf_small, stream):
    root = new_work_path(spark, "restarted")
    first = rows(stream(spark, sf_small, root=root))
    assert first and rows(stream(spark, sf_small, root=root)) == first


def test_a_summary_without_amounts_is_scored_on_the_other_metrics(spark, monkeypatch):
    summary = spark.createDataFrame([(k, dt.date(2024, 1, k), k, None) for k in range(1, 9)],
                                    "account_id long, last_date date, num_tickets long, amount decimal(28,2)")
    monkeypatch.setattr(score_stream, "current_summary", lambda *_, **__: summary)
    root = new_work_path(spark, "scores")
    score_stream.rescore(spark, "", root, 0)
    found = score_stream.latest_scores(spark, root).collect()
    assert len(found) == 8 and all(r.r_score and r.f_score and r.m_score is None for r in found)


def test_ids_are_checked_to_their_last_character(spark, sf_small):
    # Made-up profile id.
    typed = "0a1b2c3d-1111-4222-8333-4444555566ef"
    found = spark.createDataFrame([(typed,), (typed + " ",), (typed + "\n",)], "t string").select(well_formed("t").alias("ok"))
    assert [r.ok for r in found.collect()] == [True, False, False]
    assert lookup_jobs.account_lookup(spark, sf_small, None).count() == 0
