"""Restarts and reruns: streams resume without loss or double counting."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import types as T

from rfmkit.operators.summary import summarize_tickets
from rfmkit.operators.upsert import SummaryStore, id_ranges
from rfmkit.streaming.summary_stream import TICKET_SCHEMA, current_summary, run_summary_stream


def _tickets(spark, rows):
    # Made-up payment tickets for the test.
    out = []
    for tid, acc, day, amt in rows:
        ts = dt.datetime(2024, 1, day, 12, 0, 0)
        out.append((tid, acc, ts, ts + dt.timedelta(days=1),
                    Decimal(amt) if amt is not None else None, "web", None))
    return spark.createDataFrame(out, TICKET_SCHEMA)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_copies_across_batches_and_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    src = f"{root}/src"
    first = [(1, 10, 1, "5.00"), (2, 10, 2, "1.50"), (3, 11, 3, None), (4, None, 3, "2.00")]
    second = [(2, 10, 2, "1.50"), (5, 11, 9, "7.25"), (6, 12, 4, "-1.00")]
    third = [(1, 10, 1, "5.00"), (7, 10, 20, "0.00")]
    _tickets(spark, first).coalesce(1).write.parquet(f"{src}/a")
    run_summary_stream(spark, f"{src}/*", f"{root}/updates", f"{root}/ck")
    _tickets(spark, second).coalesce(1).write.parquet(f"{src}/b")
    _tickets(spark, third).coalesce(1).write.parquet(f"{src}/c")
    # restart from the same checkpoint: only the new files are read
    run_summary_stream(spark, f"{src}/*", f"{root}/updates", f"{root}/ck")
    got = _rows(current_summary(spark, f"{root}/updates"))
    want = _rows(summarize_tickets(_tickets(spark, first + second + third)))
    assert got == want


def test_upsert_merge_rerun_is_stable(spark):
    root = tempfile.mkdtemp(prefix="store-")
    before = [(1, 10, 1, "5.00"), (2, 10, 2, "1.50"), (3, 11, 3, None)]
    after = [(2, 10, 2, "1.50"), (4, 12, 5, "3.00"), (5, 10, 8, "1.00")]
    store = SummaryStore(spark, root)
    store.initialise(_tickets(spark, before))
    store.merge(_tickets(spark, after))
    once = _rows(store.summary())
    # a rerun of the same merge (as after a stop) leaves the same table
    store.merge(_tickets(spark, after))
    assert _rows(store.summary()) == once
    want = _rows(summarize_tickets(_tickets(spark, before + after)))
    assert once == want
    assert store.versions() == [0, 1, 2]


def test_uncommitted_version_is_ignored(spark):
    root = tempfile.mkdtemp(prefix="store-")
    store = SummaryStore(spark, root)
    store.initialise(_tickets(spark, [(1, 10, 1, "5.00")]))
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{root}/v00001-halfdone/summary")
    assert store.versions() == [0]
    schema = T.StructType([T.StructField("account_id", T.LongType())])
    assert store.summary().select("account_id").schema == schema


def test_a_late_ticket_does_not_widen_the_ledger_lookup(spark):
    ids = [7, 10**12, 10**12 + 5, 10**12 + 9]
    tickets = _tickets(spark, [(i, 10, 1, "1.00") for i in ids])
    assert id_ranges(tickets) == [(7, 7), (10**12, 10**12 + 9)]
    assert id_ranges(tickets.limit(0)) == []
    # The full span of the type has no gap that loses an id.
    wide = _tickets(spark, [(i, 10, 1, "1.00") for i in (-2**63, -1, 0, 2**63 - 1)])
    covered = id_ranges(wide)
    assert all(any(a <= i <= b for a, b in covered) for i in (-2**63, -1, 0, 2**63 - 1))


def test_late_and_recent_copies_are_both_found_in_the_ledger(spark):
    store = SummaryStore(spark, tempfile.mkdtemp(prefix="store-"))
    before = [(i, i % 3, 1, "1.00") for i in range(0, 5000, 5)]
    after = [(5, 2, 1, "1.00"), (6, 0, 2, "2.00"), (4995, 0, 1, "1.00"), (5001, 0, 3, "4.00")]
    store.initialise(_tickets(spark, before))
    store.merge(_tickets(spark, after))
    assert _rows(store.summary()) == _rows(summarize_tickets(_tickets(spark, before + after)))
