"""Streams of many small batches: merged updates, refits now and then, and the state store."""

from __future__ import annotations

import os

import pytest
from rfmkit.session import new_work_path
from rfmkit.sources.tables import read_tickets
from rfmkit.streaming import lookup_stream, score_stream, summary_stream

PROVIDER = next(iter(summary_stream.STATE_SETTINGS))


def rows(frame):
    return sorted(frame.collect(), key=str)


@pytest.fixture(scope="module")
def parts(spark, sf_small):
    """The tickets in seven files, each a batch of its own."""
    folder = new_work_path(spark, "parts")
    read_tickets(spark, sf_small).repartition(7).write.parquet(f"{folder}/tickets.parquet")
    return folder


@pytest.mark.parametrize("stream", [
    summary_stream.streaming_account_summary, score_stream.streaming_rfm_scores, lookup_stream.streaming_lookup_scores])
def test_a_backlog_of_many_files_takes_few_batches(spark, sf_small, stream):
    folder, root = new_work_path(spark, "backlog"), new_work_path(spark, "caught_up")
    for table in ("tickets", "lookup_requests", "accounts", "account_totals", "cut_points"):
        rows_of_table = spark.read.parquet(f"{sf_small}/{table}.parquet")
        rows_of_table.repartition(20).write.parquet(f"{folder}/{table}.parquet")
    found = rows(stream(spark, folder, root=root))
    commits = [name for name in os.listdir(f"{root.removeprefix('file:')}/checkpoint/commits") if name.isdigit()]
    assert 1 < len(commits) <= summary_stream.BACKLOG_BATCHES
    assert found == rows(stream(spark, sf_small))


def test_state_store_chosen_by_the_session_is_kept(spark):
    own = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(PROVIDER, own)
    try:
        with summary_stream.state_on_disk(spark):
            assert spark.conf.get(PROVIDER) == own
    finally:
        spark.conf.unset(PROVIDER)
    with summary_stream.state_on_disk(spark):
        assert "RocksDB" in spark.conf.get(PROVIDER)
    assert spark.conf.get(PROVIDER, None) is None
