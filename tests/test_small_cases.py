"""Small hand-built cases for scoring, write-back and lookups."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rfmkit.functions.bands import score_by_limits
from rfmkit.functions.dates import yyyymmdd
from rfmkit.operators.lookup import lookup_profile
from rfmkit.operators.reports import distribution_wide, minmax_normalize
from rfmkit.operators.scoring import fit_rfm
from rfmkit.operators.writeback import apply_scores
from tests.helpers import accounts

# Ten accounts whose optimal scores and segments were found by exhaustive search.
TEN = [
    (1, "2018-01-10", 1, "100.00", 1, 1, 1, 0),
    (2, "2018-01-12", 2, "150.50", 1, 1, 1, 0),
    (3, "2018-04-05", 10, "120.25", 2, 2, 1, 0),
    (4, "2018-04-07", 20, "2000.00", 2, 3, 3, 1),
    (5, "2018-07-01", 21, "2050.75", 3, 3, 3, 1),
    (6, "2018-07-03", 11, "1000.00", 3, 2, 2, 1),
    (7, "2018-09-20", 30, "4000.00", 4, 4, 5, 2),
    (8, "2018-12-15", 40, "4050.99", 5, 5, 5, 2),
    (9, "2018-12-17", 41, "3000.00", 5, 5, 4, 2),
    (10, "2018-12-16", 31, "4020.00", 5, 4, 5, 2),
]


def _scored(spark, rows, **kw):
    df = accounts(spark, rows)
    model = fit_rfm(df, **kw)
    return model.transform(df.withColumn("date_key", yyyymmdd("last_date"))), model


YEAR_END = ["2018-03-01", "2018-03-20", "2018-06-01", "2018-09-01", "2018-12-31", "2019-01-01"]


def test_year_boundary_encodings(spark):
    rows = [(i, d, 1, "1.00") for i, d in enumerate(YEAR_END)]
    df = accounts(spark, rows)
    by_key = fit_rfm(df, dimensions=("recency",)).transform(df).orderBy("account_id")
    by_day = fit_rfm(df, dimensions=("recency",), date_encoding="days").transform(df) \
        .orderBy("account_id")
    assert [r["r_score"] for r in by_key.collect()] == [1, 1, 2, 3, 4, 5]
    assert [r["r_score"] for r in by_day.collect()] == [1, 2, 3, 4, 5, 5]


def test_band_edges_right_closed(spark):
    df = spark.createDataFrame([(v,) for v in (-1, 10, 11, 50, 51)], "v long")
    limits = [10, 20, 30, 40, 50]
    rows = df.select(score_by_limits("v", limits).alias("s"),
                     score_by_limits("v", limits, clamp=True).alias("c")).collect()
    assert [r["s"] for r in rows] == [1, 1, 2, 5, None]
    assert [r["c"] for r in rows] == [1, 1, 2, 5, 5]


def test_few_values_fewer_scores(spark):
    rows = [(i, "2020-01-01", n, "1.00") for i, n in enumerate([1, 1, 2, 2, 9, 9])]
    scored, _ = _scored(spark, rows, dimensions=("frequency",))
    assert [r["f_score"] for r in scored.orderBy("account_id").collect()] == [1, 1, 2, 2, 3, 3]


def test_constant_amount(spark):
    rows = [(i, "2020-01-01", 1, "7.00") for i in range(4)]
    scored, _ = _scored(spark, rows, dimensions=("monetary",))
    assert {r["m_score"] for r in scored.collect()} == {1}
    norm = minmax_normalize(accounts(spark, rows), ["amount"])
    assert {r["amount_norm"] for r in norm.collect()} == {None}


def test_empty_input_raises(spark):
    with pytest.raises(ValueError):
        fit_rfm(accounts(spark, []))


def test_null_metric_skip_or_raise(spark):
    rows = [(i, "2020-01-0%d" % (i + 1), i + 1, f"{i + 1}.00") for i in range(6)]
    rows.append((9, "2020-01-09", 3, None))
    df = accounts(spark, rows)
    with pytest.raises(ValueError, match="NULL"):
        fit_rfm(df, nulls="error")
    scored = fit_rfm(df).transform(df)
    nulls = [r["account_id"] for r in scored.where(F.col("m_score").isNull()).collect()]
    assert nulls == [9]
    assert scored.where(F.col("r_score").isNull()).count() == 0


def test_identical_rows_stay(spark):
    rows = [(1, "2020-01-01", 1, "1.00"), (1, "2020-01-01", 1, "1.00"),
            (2, "2020-02-01", 5, "9.00")]
    scored, _ = _scored(spark, rows)
    assert scored.count() == 3


def test_repeated_key_takes_highest_and_partial_write(spark):
    target = spark.createDataFrame(
        [(1, 5, 5, 5), (2, None, None, None), (3, 1, 1, 1), (3, 1, 1, 1)],
        "account_id long, r_score int, f_score int, m_score int")
    scores = spark.createDataFrame(
        [(2, 2, 1, None), (2, 4, 3, None), (3, 1, 2, 3), (4, 5, 5, 5)],
        "account_id long, r_score int, f_score int, m_score int")
    out = sorted(tuple(r) for r in apply_scores(target, scores).collect())
    assert out == [(1, 5, 5, 5), (2, 4, 3, None), (3, 1, 2, 3), (3, 1, 2, 3)]


def test_large_key_preserved(spark):
    big = 9007199254740993
    rows = [(big, "2020-01-01", 1, "1.00"), (big + 2, "2020-01-02", 2, "2.00")]
    scored, _ = _scored(spark, rows)
    assert sorted(r["account_id"] for r in scored.collect()) == [big, big + 2]


def test_absent_score_counts_zero(spark):
    df = spark.createDataFrame([(1, 1, 1, 1, 1, 1), (2, 1, 1, 1, 1, 1), (3, 3, 3, 3, 3, 3)],
                               "account_id long, date_key int, num_tickets long, "
                               "r_score int, f_score int, m_score int")
    df = df.withColumn("amount", F.lit(Decimal("1.00")))
    wide = {r["dimension"]: [r[f"score_{i}"] for i in range(1, 6)]
            for r in distribution_wide(df).collect()}
    assert wide["recency"] == [2, 0, 1, 0, 0]


def test_outlier_alone_in_band_five(spark):
    rows = [(i, "2020-01-01", 1, f"{i}.00") for i in range(1, 2001)]
    rows.append((5000, "2020-01-01", 1, "1000000000000.00"))
    scored, model = _scored(spark, rows, dimensions=("monetary",))
    top = scored.where(F.col("m_score") == 5).collect()
    assert [r["account_id"] for r in top] == [5000]
    assert len(model.limits["monetary"]) == 5


def test_injection_text_matches_nothing(spark):
    # Made-up profile ids and an injection string, for the test only.
    profiles = spark.createDataFrame(
        [("0a1b2c3d-1111-4222-8333-4444555566ef", 1), ("x", 2)], "id string, account_id long")
    assert lookup_profile(profiles, "x' OR '1'='1").count() == 0
    assert lookup_profile(profiles, "  0A1B2C3D-1111-4222-8333-4444555566EF\n").count() == 1
    assert lookup_profile(profiles, "0a1b2c3d1111422283334444555566ef").count() == 0
    assert lookup_profile(profiles, "").count() == 0
    assert lookup_profile(profiles, None).count() == 0


def test_scores_never_fall_and_ignore_order(spark):
    rows = [(i, f"2020-{1 + i % 12:02d}-{1 + i % 28:02d}", (i * 7) % 23, f"{(i * 37) % 101}.50")
            for i in range(200)]
    df = accounts(spark, rows)
    a = fit_rfm(df.coalesce(1))
    b = fit_rfm(df.repartition(5).orderBy(F.rand(3)))
    assert a.limits == b.limits
    scored = a.transform(df).collect()
    pairs = sorted((r["num_tickets"], r["f_score"]) for r in scored)
    assert all(pairs[i][1] <= pairs[i + 1][1] for i in range(len(pairs) - 1))


def test_jdbc_update_is_one_set_based_statement():
    from rfmkit.sources.jdbc import update_statement
    sql = update_statement("account_totals", "staged_scores", "account_id",
                           ["r_score", "f_score", "m_score"])
    assert sql.startswith('UPDATE "account_totals" SET "r_score" = (SELECT s."r_score"')
    assert sql.count("SELECT") == 4 and "INSERT" not in sql
    with pytest.raises(ValueError):
        update_statement("t; DROP TABLE x", "s", "account_id", ["r_score"])


def test_random_start_scores_are_ordered_bands(spark, sf_small):
    from rfmkit.plans.account_jobs import rfm_scores_random_start
    rows = rfm_scores_random_start(spark, sf_small).collect()
    for value, score in (("date_key", "r_score"), ("num_tickets", "f_score"),
                         ("amount", "m_score")):
        pairs = sorted((r[value], r[score]) for r in rows if r[value] is not None)
        assert {p[1] for p in pairs} <= {1, 2, 3, 4, 5}
        assert all(pairs[i][1] <= pairs[i + 1][1] for i in range(len(pairs) - 1))


def test_missing_or_mistyped_role_fails_clearly(spark):
    from rfmkit.sources.tables import bind_columns
    df = spark.createDataFrame([(1, "2020-01-01", 3, "x")],
                               "account_id long, last_date string, num_tickets long, amount string")
    text_date = bind_columns(df.drop("amount").withColumn("amount", F.lit(1)),
                             {"account_id": "account_id", "last_date": "last_date",
                              "num_tickets": "num_tickets", "amount": "amount"})
    assert str(text_date.first()["last_date"]) == "2020-01-01"
    roles = {"account_id": "account_id", "last_date": "last_date", "num_tickets": "num_tickets",
             "amount": "amount"}
    with pytest.raises(TypeError, match="amount"):
        bind_columns(df, roles)
    with pytest.raises(ValueError, match="missing"):
        bind_columns(df.drop("num_tickets"), roles)


def test_table_profile_matches_stored_schema(spark, sf_small):
    import os
    from rfmkit.plans.account_jobs import table_profile
    path = os.path.join(sf_small, "account_totals.parquet")
    stored = spark.read.parquet(path)
    rows = sorted(table_profile(spark, sf_small).collect(), key=lambda r: r["position"])
    assert [r["column_name"] for r in rows] == stored.columns
    assert [r["data_type"] for r in rows] == [f.dataType.simpleString() for f in stored.schema]
    assert {r["row_count"] for r in rows} == {stored.count()}
    assert {r["column_count"] for r in rows} == {len(stored.columns)}


def test_mllib_method_gives_ordered_limits(spark):
    rows = [(i, f"2020-{1 + i % 12:02d}-01", 1 + i % 17, f"{(i * 37) % 1001}.00") for i in range(120)]
    model = fit_rfm(accounts(spark, rows), method="mllib", seed=3)
    for lims in model.limits.values():
        assert lims == sorted(lims) and 1 <= len(lims) <= 5


def test_quarantine_reasons_and_copies(spark):
    import datetime as dt
    from rfmkit.operators.summary import quarantine_tickets
    from rfmkit.streaming.summary_stream import TICKET_SCHEMA
    ts = dt.datetime(2024, 1, 1)
    # Made-up tickets for the test: copies, a null account and a null amount.
    rows = [(1, 10, ts, ts, Decimal("1.00"), "web", None)] * 3 + [
        (2, None, ts, ts, Decimal("2.00"), None, "x"), (3, 11, ts, ts, None, "app", None),
        (3, 11, ts, ts, None, "app", None)]
    out = quarantine_tickets(spark.createDataFrame(rows, TICKET_SCHEMA))
    got = sorted((r["ticket_id"], r["reason"]) for r in out.collect())
    assert got == [(1, "repeated"), (1, "repeated"), (2, "null_account"), (3, "null_amount"),
                   (3, "null_amount"), (3, "repeated")]


def test_saved_model_reloads_and_scores_the_same(spark, sf_small):
    import tempfile
    from rfmkit.operators.scoring import RfmModel
    from rfmkit.sources.tables import read_account_totals
    totals = read_account_totals(spark, sf_small)
    model = fit_rfm(totals)
    path = model.save(spark, tempfile.mkdtemp(prefix="model-") + "/cut_points")
    again = RfmModel.from_cut_points(spark.read.parquet(path))
    assert again.model_id == model.model_id
    cols = ["account_id", "r_score", "f_score", "m_score"]
    a = sorted(tuple(r) for r in model.transform(totals).select(*cols).collect())
    b = sorted(tuple(r) for r in again.transform(totals).select(*cols).collect())
    assert a == b
    with pytest.raises(ValueError, match="does not exist"):
        RfmModel.from_cut_points(spark.read.parquet(path), model_id=-1)


def test_scored_table_is_written_where_asked(spark, sf_small, tmp_path):
    from rfmkit.plans.account_jobs import rfm_scores
    path = str(tmp_path / "scored")
    scored = rfm_scores(spark, sf_small, output_path=path)
    written = spark.read.parquet(path)
    assert written.count() == scored.count()
    assert written.where(F.col("m_score").isNotNull()).count() > 0


def test_null_metric_stops_scoring_before_any_write(spark, tmp_path):
    from rfmkit.plans.account_jobs import rfm_scores
    (accounts(spark, [(1, "2020-01-01", 1, "5.00"), (2, None, 2, "6.00")])
     .selectExpr("*", "CAST(NULL AS INT) AS r_score", "CAST(NULL AS INT) AS f_score",
                 "CAST(NULL AS INT) AS m_score")
     .write.parquet(str(tmp_path / "account_totals.parquet")))
    path = tmp_path / "scored"
    with pytest.raises(ValueError, match="last_date"):
        rfm_scores(spark, str(tmp_path), output_path=str(path), nulls="error")
    assert not path.exists()
