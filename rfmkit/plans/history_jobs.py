"""Scores over time: month by month, run by run, and as they stood when somebody asked.

The ``*_SQL`` constants are expected-result queries in DuckDB's dialect over the same tables.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rfmkit.functions.dates import utc_date
from rfmkit.operators.group_banding import BANDS, fit_counted_groups
from rfmkit.operators.lookup import resolve_requests
from rfmkit.operators.scoring import SCALE, SCORE_OF, metric_points, metric_value, score_summary
from rfmkit.operators.summary import SUMMARY_COLUMNS, distinct_tickets
from rfmkit.operators.upsert import SummaryStore
from rfmkit.operators.versions import PublishedTable
from rfmkit.operators.writeback import stored
from rfmkit.plans.band_sql import bands_sql
from rfmkit.plans.lookup_jobs import _KEYED_REQUESTS
from rfmkit.plans.ticket_jobs import DEFAULT_CUTOFF
from rfmkit.session import new_work_path, table_path
from rfmkit.sources.tables import (read_cut_points, read_lookup_requests, read_profiles,
                                   read_tickets)

SCORES = [*SCORE_OF.values()]
# Months whose limits, a few numbers each, are sent to every worker; more are joined instead.
MONTHS_TO_SEND = 10_000


# --- month by month -----------------------------------------------------------

def _month_number(date: Column) -> Column:
    """Months since the year 0, so that neighbouring months are one apart."""
    return F.year(date) * 12 + F.month(date) - 1


def running_summaries(tickets: DataFrame) -> DataFrame:
    """(account_id, since, until, last_date, num_tickets, amount): each account's summaries and the months they hold for.

    An account has a row for each month with tickets, which holds up to the month before the next one;
    until is null in its last row. Tickets are first summed per account and month, so an account
    with very many tickets is as light as any other before its running totals are taken.
    """
    monthly = (
        distinct_tickets(tickets).where(F.col("account_id").isNotNull())
        .withColumn("since", _month_number(utc_date("ticket_ts")))
        .groupBy("account_id", "since")
        .agg(F.max("ticket_ts").alias("latest"), F.count(F.lit(1)).alias("num_tickets"), F.sum("amount").alias("amount")))
    in_order = Window.partitionBy("account_id").orderBy("since")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "account_id", "since", (F.lead("since").over(in_order) - 1).alias("until"),
        utc_date(F.max("latest").over(so_far)).alias("last_date"),
        F.sum("num_tickets").over(so_far).cast("long").alias("num_tickets"),
        F.sum("amount").over(so_far).cast("decimal(28,2)").alias("amount"))


def limits_by_month(summaries: DataFrame) -> DataFrame:
    """(month, recency, frequency, monetary): the ascending band limits of each month, fitted over all its accounts.

    Equal values that hold for the same months are counted before they are laid out month by month.
    """
    counted = metric_points(summaries, keep=["since", "until"]).groupBy("dimension", "value", "since", "until").count()
    distinct = (counted.repartition("dimension", "value")
                .select("dimension", "value", "count", F.explode(F.sequence("since", "until")).alias("month"))
                .groupBy("dimension", "value", "month").agg(F.sum("count").alias("weight")))
    # Months and metrics as one number: a group's name stands in every row.
    place = F.array_position(F.array(*map(F.lit, SCORE_OF)), F.col("dimension")).cast("int") - 1
    limits = stored(fit_counted_groups(distinct.select(
        (F.col("month") * len(SCORE_OF) + place).alias("dimension"), "value", "weight")), "month_limits")
    return limits.groupBy(F.floor(F.col("dimension") / len(SCORE_OF)).cast("int").alias("month")).agg(*[
        F.first(F.when(F.col("dimension") % len(SCORE_OF) == i, F.col("limits")), ignorenulls=True).alias(dim)
        for i, dim in enumerate(SCORE_OF)])


def score_by_month(summaries: DataFrame) -> DataFrame:
    """The summary of every account at the end of each month with its scores; ``month`` is the month as yyyy-MM.

    ``summaries`` is as from ``running_summaries`` and is read more than once. Each month is fitted
    alone, and all go through the same fitting jobs. A null value, or a metric that no account has
    in a month, scores null.
    """
    last = summaries.agg(F.max("since")).first()[0]
    summaries = summaries.withColumn("until", F.coalesce("until", F.lit(last).cast("int")))
    first_day = F.make_date(F.floor(F.col("month") / 12), F.col("month") % 12 + 1, F.lit(1))
    limits = limits_by_month(summaries).select(
        F.col("month").alias("number"), F.last_day(first_day).alias("month_end"), F.date_format(first_day, "yyyy-MM").alias("month"), *SCORE_OF)
    kind = limits.schema["monetary"].dataType.elementType
    if limits.count() <= MONTHS_TO_SEND:
        limits = F.broadcast(limits)
    values = [(metric_value(dim) * F.lit(10 ** SCALE[dim]) if SCALE[dim] else metric_value(dim)).cast(kind).alias(f"{dim}_value")
              for dim in SCORE_OF]
    history = summaries.select(*SUMMARY_COLUMNS, *values, F.explode(F.sequence("since", "until")).alias("number"))

    def score(dim: str) -> Column:
        value = F.col(f"{dim}_value")
        below = reduce(add, [F.coalesce((F.get(dim, F.lit(i)) < value).cast("int"), F.lit(0)) for i in range(BANDS)])
        return F.when(value.isNotNull() & F.col(dim).isNotNull(), below + 1).cast("int")

    return history.join(limits, "number").select(
        "month_end", *SUMMARY_COLUMNS, *[score(dim).alias(column) for dim, column in SCORE_OF.items()], "month")


def rfm_scores_by_month(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Every account's summary and scores as they stood at the end of each month.

    The history is published under ``root`` with a folder for each month, so that
    ``read_months`` reads only those asked for; a rerun on the same root replaces months.
    """
    summaries = stored(running_summaries(read_tickets(spark, base_dir)), "running_summaries")
    table = PublishedTable(spark, root or new_work_path(spark, "score_months"))
    table.publish(score_by_month(summaries), part="month")
    return table.read_parts()


def read_months(spark: SparkSession, root: str, months: Sequence[str] | None = None) -> DataFrame:
    """The published history, or only its months given as yyyy-MM."""
    return PublishedTable(spark, root).read_parts(months)


_DATE_KEY = "CAST(year({0}) * 10000 + month({0}) * 100 + day({0}) AS BIGINT)"


def _scored_sql(points: str, snapshots: str, group: str) -> str:
    """WITH-list ending in ``scored``: the snapshots with the scores of their group's own bands."""
    value = {"recency": _DATE_KEY.format("last_date"), "frequency": "num_tickets", "monetary": "CAST(amount * 100 AS HUGEINT)"}
    found = ", ".join(f"""CASE WHEN {v} IS NULL THEN NULL ELSE (SELECT CAST(min(score) AS INTEGER) FROM band_limits
      WHERE dimension = {group} || ':{dim}' AND upper_limit_units >= {v}) END AS {SCORE_OF[dim]}""" for dim, v in value.items())
    all_points = " UNION ALL ".join(f"SELECT {group} || ':{dim}' AS dimension, {v} AS value FROM {snapshots} WHERE {v} IS NOT NULL"
                                    for dim, v in value.items())
    return points + bands_sql(all_points) + f", scored AS (SELECT *, {found} FROM {snapshots})"


_DISTINCT_TICKETS = """
t AS (SELECT ticket_id, any_value(account_id) AS account_id, any_value(ticket_ts) AT TIME ZONE 'UTC' AS ticket_ts,
             any_value(loaded_at) AS loaded_at, any_value(amount) AS amount FROM tickets GROUP BY ticket_id)
"""

RFM_SCORES_BY_MONTH_SQL = _scored_sql("WITH" + _DISTINCT_TICKETS + """,
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(ticket_ts)), max(ticket_ts), INTERVAL 1 MONTH)) AS DATE) AS first
           FROM t WHERE account_id IS NOT NULL),
history AS (SELECT last_day(first) AS month_end, account_id, CAST(max(ticket_ts) AS DATE) AS last_date,
                   CAST(count(*) AS BIGINT) AS num_tickets, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
            FROM months JOIN t ON ticket_ts < first + INTERVAL 1 MONTH
            WHERE account_id IS NOT NULL GROUP BY first, account_id),
""", "history", "CAST(month_end AS VARCHAR)") + " SELECT * FROM scored"


# --- run by run ---------------------------------------------------------------

def scoring_run(spark: SparkSession, root: str, tickets: DataFrame, run: int) -> DataFrame:
    """Merge new tickets, rescore all accounts, publish the scores and return the changed ones.

    Runs count from 0. The summary is kept under ``root``/summary and the scores are published under
    ``root``/scores, where ``current_scores`` reads the latest. A run that was stopped goes on
    from what it had finished, and one that is repeated returns the same changes.
    """
    summaries, scores = SummaryStore(spark, f"{root}/summary"), PublishedTable(spark, f"{root}/scores")
    if run not in (done := summaries.versions()):
        if run != len(done):
            raise ValueError(f"run {run} is not the next one; {len(done)} are finished")
        summaries.merge(tickets)
    if run not in scores.versions():
        scores.publish(score_summary(summaries.summary(run)), run)
    return score_changes(scores.read(run - 1) if run else None, scores.read(run))


def current_scores(spark: SparkSession, root: str) -> DataFrame:
    """The scores of the latest finished run."""
    return PublishedTable(spark, f"{root}/scores").read()


def score_changes(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Accounts whose scores differ from the old ones, or that had none."""
    after = new.select("account_id", *[F.col(c).alias(f"new_{c}") for c in SCORES])
    before = (after.limit(0) if old is None else old).select(
        F.col("account_id").alias("old_account"), *[F.col(c if old is not None else f"new_{c}").alias(f"old_{c}") for c in SCORES])
    same = F.lit(True)
    for c in SCORES:
        same &= F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    known = F.col("old_account").isNotNull()
    return (after.join(before, after["account_id"] == before["old_account"], "left").where(~known | ~same)
            .select("account_id", F.when(known, "changed").otherwise("new").alias("change"),
                    *[f"old_{c}" for c in SCORES], *[f"new_{c}" for c in SCORES]))


def score_refresh(spark: SparkSession, base_dir: str, cutoff: _dt.datetime = DEFAULT_CUTOFF,
                  root: str | None = None) -> DataFrame:
    """Accounts whose scores change when the tickets loaded from ``cutoff`` on are merged in."""
    tickets, root = read_tickets(spark, base_dir), root or new_work_path(spark, "scoring_runs")
    scoring_run(spark, root, tickets.where(F.col("loaded_at") < F.lit(cutoff)), 0)
    return scoring_run(spark, root, tickets.where(F.col("loaded_at") >= F.lit(cutoff)), 1)


SCORE_REFRESH_SQL = _scored_sql("WITH" + _DISTINCT_TICKETS.replace("any_value(loaded_at)", "min(loaded_at)") + """,
runs AS (SELECT 'old' AS run UNION ALL SELECT 'new'),
snapshots AS (SELECT run, account_id, CAST(max(ticket_ts) AS DATE) AS last_date, CAST(count(*) AS BIGINT) AS num_tickets,
                     CAST(sum(amount) AS DECIMAL(28,2)) AS amount
              FROM runs JOIN t ON run = 'new' OR loaded_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
              WHERE account_id IS NOT NULL GROUP BY run, account_id),
""", "snapshots", "run") + """
SELECT n.account_id, CASE WHEN o.account_id IS NULL THEN 'new' ELSE 'changed' END AS change,
       o.r_score AS old_r_score, o.f_score AS old_f_score, o.m_score AS old_m_score,
       n.r_score AS new_r_score, n.f_score AS new_f_score, n.m_score AS new_m_score
FROM (SELECT * FROM scored WHERE run = 'new') n LEFT JOIN (SELECT * FROM scored WHERE run = 'old') o ON n.account_id = o.account_id
WHERE o.account_id IS NULL OR (o.r_score, o.f_score, o.m_score) IS DISTINCT FROM (n.r_score, n.f_score, n.m_score)
"""


# --- as of a moment -----------------------------------------------------------

def summaries_as_of(asked: DataFrame, tickets: DataFrame) -> DataFrame:
    """The summary of the account of each row of ``asked`` over the tickets loaded by its moment.

    ``asked`` has account_id and moment, ``tickets`` one row per ticket. Both are laid on one time
    line per account, where running totals meet each moment: no moment is paired with every ticket.
    Time lines are cut into months; totals of whole months are carried over separately,
    so an account with very many tickets is spread over tasks.
    """
    line = tickets.select("account_id", F.col("loaded_at").alias("moment"), "ticket_ts", "amount", F.lit(1).alias("n")).unionByName(
        asked.select("account_id", "moment", F.lit(None).cast("timestamp").alias("ticket_ts"),
                     F.lit(None).cast("decimal(18,2)").alias("amount"), F.lit(0).alias("n")).distinct())
    # Rows of one account and moment become one, so equal moments need no order.
    moments = stored(line.groupBy("account_id", "moment").agg(
        F.max("ticket_ts").alias("latest"), F.sum("n").alias("num_tickets"), F.sum("amount").alias("amount"),
        F.min("n").alias("asked")).withColumn("month", F.trunc(utc_date("moment"), "month")), "moments")

    def running(window, suffix: str) -> list:
        return [F.max("latest").over(window).alias(f"latest{suffix}"), F.sum("num_tickets").over(window).alias(f"num_tickets{suffix}"),
                F.sum("amount").over(window).alias(f"amount{suffix}")]

    months = moments.groupBy("account_id", "month").agg(
        F.max("latest").alias("latest"), F.sum("num_tickets").alias("num_tickets"), F.sum("amount").alias("amount"))
    earlier = stored(months.select("account_id", "month", *running(
        Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1), "_before")), "months_before")
    within = moments.select("account_id", "month", "moment", "asked", *running(
        Window.partitionBy("account_id", "month").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0), "")).where("asked = 0")
    amount = F.when(F.col("amount").isNull(), F.col("amount_before")).when(
        F.col("amount_before").isNull(), F.col("amount")).otherwise(F.col("amount") + F.col("amount_before"))
    return within.join(earlier, ["account_id", "month"]).select(
        "account_id", "moment", utc_date(F.greatest("latest", "latest_before")).alias("last_date"),
        (F.col("num_tickets") + F.coalesce("num_tickets_before", F.lit(0))).cast("long").alias("num_tickets"),
        amount.cast("decimal(28,2)").alias("amount"))


def models_by_time(cut_points: DataFrame) -> DataFrame:
    """One row for each time from which another model is the latest: since, until and the model's limits."""
    metrics = {dim: F.array_sort(F.collect_set(F.when(F.col("dimension") == dim, F.col("upper_limit")))) for dim in SCORE_OF}
    # A model's limits count from when all of them are there.
    models = cut_points.groupBy("model_id").agg(F.max("fitted_at").alias("since"), *[c.alias(dim) for dim, c in metrics.items()])
    latest = models.groupBy("since").agg(F.max_by(F.struct("model_id", *metrics), "model_id").alias("model"))
    until = F.lead("since").over(Window.partitionBy(F.lit(0)).orderBy("since"))
    return latest.select("since", until.alias("until"), "model.*")


def lookup_scores_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each lookup request with the scores that its account had at that moment.

    Only tickets loaded and models fitted by then count. The models are few: they are saved by hand.
    """
    resolved = resolve_requests(read_lookup_requests(spark, base_dir), read_profiles(spark, base_dir))
    tickets = read_tickets(spark, base_dir).groupBy("ticket_id").agg(
        *[F.first(c).alias(c) for c in ("account_id", "ticket_ts", "amount")], F.min("loaded_at").alias("loaded_at"))
    asked = resolved.where("account_id IS NOT NULL").select("account_id", F.col("requested_at").alias("moment"))
    known = stored(summaries_as_of(asked, tickets.where("account_id IS NOT NULL")), "summaries_as_of")
    models = models_by_time(read_cut_points(spark, table_path(base_dir, "cut_points")))
    at_the_time = (F.col("requested_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("requested_at") < F.col("until")))
    found = (resolved.withColumn("moment", F.col("requested_at")).join(known, ["account_id", "moment"], "left")
             .join(F.broadcast(models), at_the_time, "left"))

    def score(dim: str):
        value, limits = metric_value(dim), F.col(dim)
        below = F.size(F.filter(limits, lambda limit: limit < value))
        return F.when(value.isNotNull() & (F.col("num_tickets") > 0) & (F.size(limits) > 0),
                      F.least(below + 1, F.size(limits))).cast("int")

    return found.select("request_id", "requested_at", "profile_id", "account_id", "model_id", "num_tickets",
                        *[score(dim).alias(column) for dim, column in SCORE_OF.items()])


def _score_as_of_sql(value: str, dim: str) -> str:
    limits = f"FROM cut_points c WHERE c.model_id = k.model_id AND c.dimension = '{dim}'"
    return f"""CASE WHEN {value} IS NOT NULL THEN CAST(coalesce((SELECT min(score) {limits} AND upper_limit >= {value}),
      (SELECT max(score) {limits})) AS INTEGER) END AS {SCORE_OF[dim]}"""


LOOKUP_SCORES_AS_OF_SQL = "WITH " + _KEYED_REQUESTS + "," + _DISTINCT_TICKETS.replace("any_value(loaded_at)", "min(loaded_at)") + """,
k AS (SELECT r.request_id, r.requested_at, r.profile_id, r.account_id, CAST(max(ticket_ts) AS DATE) AS last_date,
             count(t.ticket_id) AS n, CAST(sum(amount) AS DECIMAL(28,2)) AS amount,
             (SELECT arg_max(model_id, (fitted_at, model_id)) FROM cut_points c WHERE c.fitted_at <= r.requested_at) AS model_id
      FROM resolved r LEFT JOIN t ON t.account_id = r.account_id AND t.loaded_at <= r.requested_at
      GROUP BY r.request_id, r.requested_at, r.profile_id, r.account_id)
SELECT request_id, requested_at, profile_id, account_id, CAST(model_id AS BIGINT) AS model_id,
       CASE WHEN account_id IS NOT NULL THEN CAST(n AS BIGINT) END AS num_tickets,
""" + ",\n".join([_score_as_of_sql(_DATE_KEY.format("last_date"), "recency"),
                  _score_as_of_sql("CASE WHEN n > 0 THEN n END", "frequency"), _score_as_of_sql("amount", "monetary")]) + " FROM k"
