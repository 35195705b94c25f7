"""Reports on the customer base: who is slipping away, where the best customers are, what does not add up.

The ``*_SQL`` constants are expected-result queries in DuckDB's dialect over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rfmkit.functions.dates import utc_date
from rfmkit.operators.scoring import score_summary
from rfmkit.operators.summary import distinct_tickets, summarize_tickets
from rfmkit.operators.writeback import best_scores_per_key, stored
from rfmkit.plans.account_jobs import SCORED, score_totals
from rfmkit.plans.lookup_jobs import PROFILE_SCORES_SQL, SCORES, profile_scores
from rfmkit.plans.ticket_jobs import ACCOUNT_SUMMARY_SQL, TICKET_RFM_SCORES_SQL
from rfmkit.session import new_work_path
from rfmkit.sources.tables import (read_account_totals, read_account_totals_with_scores,
                                   read_profiles, read_tickets)


def ticket_days(tickets: DataFrame) -> DataFrame:
    """Per account its ticket days, the last of them and the longest gap between two neighbouring ones.

    Tickets are first reduced to one row per account and day, so the busiest account has no more
    rows than there are days.
    """
    days = tickets.where(F.col("account_id").isNotNull()).select("account_id", utc_date("ticket_ts").alias("day")).distinct()
    gap = F.date_diff("day", F.lag("day").over(Window.partitionBy("account_id").orderBy("day")))
    return days.withColumn("gap", gap).groupBy("account_id").agg(
        F.max("day").alias("last_date"), F.count(F.lit(1)).alias("ticket_days"), F.max("gap").alias("longest_gap"))


def lapsing_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts now silent for longer than ever before, with their monetary score."""
    tickets = read_tickets(spark, base_dir)
    days = stored(ticket_days(tickets), "ticket_days")
    latest = days.agg(F.max("last_date")).first()[0]
    scores = score_summary(stored(summarize_tickets(tickets), "account_summary")).select("account_id", "m_score")
    silent = days.withColumn("silent_days", F.date_diff(F.lit(latest), "last_date")).where("silent_days > longest_gap")
    return silent.join(scores, "account_id").select(
        "account_id", "last_date", "ticket_days", "longest_gap", "silent_days", "m_score")


LAPSING_ACCOUNTS_SQL = """
WITH d AS (SELECT DISTINCT account_id, CAST(ticket_ts AT TIME ZONE 'UTC' AS DATE) AS day FROM tickets WHERE account_id IS NOT NULL),
g AS (SELECT *, day - lag(day) OVER (PARTITION BY account_id ORDER BY day) AS gap FROM d),
a AS (SELECT account_id, max(day) AS last_date, CAST(count(*) AS BIGINT) AS ticket_days, CAST(max(gap) AS INTEGER) AS longest_gap,
             CAST((SELECT max(day) FROM d) - max(day) AS INTEGER) AS silent_days FROM g GROUP BY account_id)
SELECT a.*, s.m_score FROM a JOIN (""" + TICKET_RFM_SCORES_SQL + """) s ON a.account_id = s.account_id WHERE silent_days > longest_gap
"""


def portfolio_score_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles and mean scores per branch and product, with subtotals.

    A level uses the columns it is named after; a null there is a group of its own, while the
    other columns are null because they play no part.
    """
    scores = profile_scores(spark, base_dir)
    profiles = read_profiles(spark, base_dir).select("id", "branch")
    level = F.element_at(F.array(*map(F.lit, ["branch_product", "branch", "product", "all"])), F.grouping_id().cast("int") + 1)
    return (scores.join(profiles, "id").cube("branch", "product")
            .agg(level.alias("level"), F.count(F.lit(1)).alias("profiles"),
                 F.count_if(F.col("r_score").isNotNull() & F.col("f_score").isNotNull() & F.col("m_score").isNotNull()).alias("scored"),
                 *[F.avg(c).alias(c.replace("score", "mean")) for c in SCORES])
            .select("level", "branch", "product", "profiles", "scored", *[c.replace("score", "mean") for c in SCORES]))


PORTFOLIO_SCORE_REPORT_SQL = """
WITH p AS (SELECT s.*, a.branch FROM (""" + PROFILE_SCORES_SQL + """) s JOIN accounts a ON a.id = s.id),
levels AS (
  SELECT 'branch_product' AS level, branch, product, * EXCLUDE (branch, product) FROM p
  UNION ALL SELECT 'branch', branch, NULL, * EXCLUDE (branch, product) FROM p
  UNION ALL SELECT 'product', NULL, product, * EXCLUDE (branch, product) FROM p
  UNION ALL SELECT 'all', NULL, NULL, * EXCLUDE (branch, product) FROM p)
SELECT level, branch, product, CAST(count(*) AS BIGINT) AS profiles, CAST(count(r_score + f_score + m_score) AS BIGINT) AS scored,
       avg(r_score) AS r_mean, avg(f_score) AS f_mean, avg(m_score) AS m_mean
FROM levels GROUP BY level, branch, product
"""


def summary_differences(stored_rows: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Stored summary rows that differ from the rebuilt ones, and accounts that only one side has."""
    metrics = ["last_date", "num_tickets", "amount"]
    left = stored_rows.select("account_id", *metrics).distinct().select(
        "account_id", *[F.col(c).alias(f"stored_{c}") for c in metrics], F.lit(True).alias("stored"))
    right = rebuilt.select("account_id", *[F.col(c).alias(f"rebuilt_{c}") for c in metrics], F.lit(True).alias("rebuilt"))
    same = F.lit(True)
    for c in metrics:
        same &= F.col(f"stored_{c}").eqNullSafe(F.col(f"rebuilt_{c}"))
    status = F.when(F.col("rebuilt").isNull(), "no_tickets").when(F.col("stored").isNull(), "not_stored").when(~same, "different")
    return (left.join(right, "account_id", "full").withColumn("status", status).where("status IS NOT NULL")
            .select("account_id", "status", *[f"{side}_{c}" for c in metrics for side in ("stored", "rebuilt")]))


def summary_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every disagreement between the account summary and the tickets behind it."""
    return summary_differences(read_account_totals(spark, base_dir), summarize_tickets(read_tickets(spark, base_dir)))


SUMMARY_RECONCILIATION_SQL = """
WITH s AS (SELECT DISTINCT account_id, last_date, num_tickets, amount, true AS there FROM account_totals),
r AS (SELECT *, true AS there FROM (""" + ACCOUNT_SUMMARY_SQL + """))
SELECT coalesce(s.account_id, r.account_id) AS account_id,
       CASE WHEN r.there IS NULL THEN 'no_tickets' WHEN s.there IS NULL THEN 'not_stored' ELSE 'different' END AS status,
       s.last_date AS stored_last_date, r.last_date AS rebuilt_last_date, s.num_tickets AS stored_num_tickets,
       r.num_tickets AS rebuilt_num_tickets, s.amount AS stored_amount, r.amount AS rebuilt_amount
FROM s FULL JOIN r ON s.account_id = r.account_id
WHERE s.there IS NULL OR r.there IS NULL OR (s.last_date, s.num_tickets, s.amount) IS DISTINCT FROM (r.last_date, r.num_tickets, r.amount)
"""


def update_statements(target: DataFrame, scores: DataFrame, table: str = "account_totals") -> DataFrame:
    """One MySQL statement for each account of ``target`` whose stored scores are not its best new ones."""
    best = best_scores_per_key(scores).select("account_id", *[F.col(c).alias(f"new_{c}") for c in SCORES])
    differs = F.lit(False)
    for c in SCORES:
        differs |= ~F.col(c).eqNullSafe(F.col(f"new_{c}"))
    changed = target.select("account_id", *SCORES).distinct().join(best, "account_id").where(differs).dropDuplicates(["account_id"])
    sets = [part for c in SCORES for part in (F.lit(f"{c} = "), F.coalesce(F.col(f"new_{c}").cast("string"), F.lit("NULL")), F.lit(", "))]
    return changed.select("account_id", F.concat(
        F.lit(f"UPDATE {table} SET "), *sets[:-1], F.lit(" WHERE account_id = "), F.col("account_id").cast("string"), F.lit(";")).alias("statement"))


def score_update_statements(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """The new scores as update statements, also written to ``output_path`` as plain text, one per line."""
    scored, _ = score_totals(spark, base_dir)
    statements = stored(update_statements(read_account_totals_with_scores(spark, base_dir), scored), "score_updates")
    statements.select("statement").write.text(output_path or new_work_path(spark, "score_update_statements"))
    return statements


SCORE_UPDATE_STATEMENTS_SQL = SCORED + """,
best AS (SELECT account_id, max(r_score) AS r, max(f_score) AS f, max(m_score) AS m FROM scored GROUP BY account_id)
SELECT DISTINCT b.account_id, 'UPDATE account_totals SET r_score = ' || coalesce(CAST(r AS VARCHAR), 'NULL') || ', f_score = '
  || coalesce(CAST(f AS VARCHAR), 'NULL') || ', m_score = ' || coalesce(CAST(m AS VARCHAR), 'NULL') || ' WHERE account_id = '
  || CAST(b.account_id AS VARCHAR) || ';' AS statement
FROM best b JOIN account_totals t ON t.account_id = b.account_id
WHERE (t.r_score, t.f_score, t.m_score) IS DISTINCT FROM (b.r, b.f, b.m)
"""


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per starting month and months since: how many of its accounts are active, and what they pay.

    Tickets are first summed per account and month, so neither a busy account nor a large cohort weighs much.
    """
    tickets = distinct_tickets(read_tickets(spark, base_dir)).where(F.col("account_id").isNotNull())
    monthly = stored(tickets.groupBy("account_id", F.trunc(utc_date("ticket_ts"), "month").alias("month")).agg(
        F.sum("amount").alias("amount")), "monthly_tickets")
    start = F.min("month").over(Window.partitionBy("account_id"))
    cohorts = monthly.withColumn("cohort_month", start).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_accounts"), F.sum("amount").alias("amount"))
    last = monthly.agg(F.max("month")).first()[0]
    # From here on there is at most one row for each two months.
    since = F.months_between("month", "cohort_month").cast("int")
    sizes = cohorts.where("month = cohort_month").select("cohort_month", F.col("active_accounts").alias("cohort_accounts"))
    every = sizes.withColumn("months_since", F.explode(F.sequence(F.lit(0), F.months_between(F.lit(last), "cohort_month").cast("int"))))
    found = every.join(cohorts.withColumn("months_since", since).drop("month"), ["cohort_month", "months_since"], "left")
    active = F.coalesce("active_accounts", F.lit(0)).cast("long")
    return found.select("cohort_month", "months_since", "cohort_accounts", active.alias("active_accounts"),
                        (active / F.col("cohort_accounts")).alias("retention"),
                        F.coalesce("amount", F.lit(0)).cast("decimal(28,2)").alias("amount"))


COHORT_RETENTION_SQL = """
WITH u AS (SELECT any_value(account_id) AS account_id, any_value(ticket_ts) AS ticket_ts, any_value(amount) AS amount FROM tickets GROUP BY ticket_id),
t AS (SELECT account_id, CAST(date_trunc('month', ticket_ts AT TIME ZONE 'UTC') AS DATE) AS month, amount FROM u WHERE account_id IS NOT NULL),
c AS (SELECT account_id, min(month) AS cohort_month FROM t GROUP BY account_id),
s AS (SELECT cohort_month, count(*) AS n FROM c GROUP BY cohort_month),
m AS (SELECT cohort_month, n, unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(month) FROM t)))) AS k FROM s),
a AS (SELECT cohort_month, date_diff('month', cohort_month, month) AS k, count(DISTINCT account_id) AS active, sum(amount) AS amount
      FROM t JOIN c USING (account_id) GROUP BY 1, 2)
SELECT m.cohort_month, CAST(m.k AS INTEGER) AS months_since, CAST(n AS BIGINT) AS cohort_accounts, CAST(coalesce(active, 0) AS BIGINT) AS active_accounts,
       coalesce(active, 0) / n AS retention, CAST(coalesce(amount, 0) AS DECIMAL(28,2)) AS amount
FROM m LEFT JOIN a ON a.cohort_month = m.cohort_month AND a.k = m.k
"""
