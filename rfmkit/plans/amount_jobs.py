"""Reports on amounts: tickets far out of line, and how much of the revenue the best accounts bring.

The ``*_SQL`` constants are expected-result queries in DuckDB's dialect over the same tables.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmkit.operators.running import with_running_totals
from rfmkit.operators.summary import distinct_tickets, summarize_tickets
from rfmkit.operators.writeback import stored
from rfmkit.plans.ticket_jobs import ACCOUNT_SUMMARY_SQL
from rfmkit.sources.tables import read_tickets


def usual_sizes(tickets: DataFrame) -> DataFrame:
    """Per account the median of its amounts without sign, zeros left out; the smaller of two middle ones."""
    sizes = tickets.where("amount <> 0").groupBy("account_id", F.abs("amount").alias("usual_size")).agg(F.count(F.lit(1)).alias("tickets"))
    ranked = with_running_totals(sizes, "usual_size", ["tickets"], ["account_id"])
    middle = F.expr("(total_tickets + 1) div 2")
    return ranked.where((F.col("running_tickets") >= middle) & (F.col("running_tickets") - F.col("tickets") < middle)).select("account_id", "usual_size")


def ticket_amount_outliers(spark: SparkSession, base_dir: str, factor: int | Decimal = 100) -> DataFrame:
    """Tickets more than ``factor`` times as large as their account's usual ones, reversals included."""
    tickets = stored(distinct_tickets(read_tickets(spark, base_dir)).where("account_id IS NOT NULL AND amount IS NOT NULL"), "distinct_tickets")
    usual = stored(usual_sizes(tickets), "usual_sizes")
    return tickets.join(usual, "account_id").where(F.abs("amount") > F.col("usual_size") * F.lit(factor)).select(
        "ticket_id", "account_id", "ticket_ts", "amount", "usual_size")


TICKET_AMOUNT_OUTLIERS_SQL = """
WITH u AS (SELECT ticket_id, any_value(account_id) AS account_id, any_value(ticket_ts) AS ticket_ts, any_value(amount) AS amount
           FROM tickets GROUP BY ticket_id),
m AS (SELECT account_id, quantile_disc(abs(amount), 0.5) AS usual_size FROM u WHERE amount <> 0 GROUP BY account_id)
SELECT ticket_id, u.account_id, ticket_ts, amount, usual_size FROM u JOIN m ON u.account_id = m.account_id WHERE abs(amount) > 100 * usual_size
"""


def revenue_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts ranked by amount, with the revenue of all accounts down to each and its share of the whole.

    Accounts that bring nothing are left out. Equal amounts are added up before they are ranked.
    """
    paying = stored(summarize_tickets(read_tickets(spark, base_dir)).where("amount > 0").select("account_id", "amount"), "paying_accounts")
    amounts = paying.groupBy("amount").agg(F.count(F.lit(1)).alias("accounts"), F.sum("amount").alias("revenue"))
    ranked = with_running_totals(amounts, "amount", ["accounts", "revenue"], descending=True).select(
        "amount", (F.col("running_accounts") - F.col("accounts") + 1).alias("rank"), F.col("running_revenue").cast("decimal(28,2)").alias("running_amount"),
        (F.col("running_revenue").cast("double") / F.col("total_revenue").cast("double")).alias("revenue_share"))
    return paying.join(stored(ranked, "ranked_amounts"), "amount").select("account_id", "amount", "rank", "running_amount", "revenue_share")


REVENUE_CONCENTRATION_SQL = """
WITH s AS (SELECT account_id, amount FROM (""" + ACCOUNT_SUMMARY_SQL + """) WHERE amount > 0)
SELECT account_id, amount, rank() OVER (ORDER BY amount DESC) AS rank,
       CAST(sum(amount) OVER (ORDER BY amount DESC) AS DECIMAL(28,2)) AS running_amount,
       CAST(sum(amount) OVER (ORDER BY amount DESC) AS DOUBLE) / CAST(sum(amount) OVER () AS DOUBLE) AS revenue_share FROM s
"""
