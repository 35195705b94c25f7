"""Account summaries from raw payment tickets.

A ticket may be delivered several times (identical copies), late, or with a
NULL account or amount. The summary counts each ticket_id once:

1. ``dropDuplicates(['ticket_id'])`` shuffles on ticket_id, which spreads
   evenly even when one account holds a large share of the tickets;
2. the per-account aggregate is partial on the map side, so a hot account
   reaches the final aggregate as one row per partition.

Only the four columns the summary needs are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmkit.functions.dates import utc_date

SUMMARY_COLUMNS = ["account_id", "last_date", "num_tickets", "amount"]
# Largest number of extra copies of one ticket materialised in one array.
COPY_CHUNK = 10_000


def distinct_tickets(tickets: DataFrame) -> DataFrame:
    """One row per ticket_id with the columns the summary uses."""
    return (tickets.select("ticket_id", "account_id", "ticket_ts", "amount")
            .dropDuplicates(["ticket_id"]))


def summarize_tickets(tickets: DataFrame) -> DataFrame:
    """(account_id, last_date, num_tickets, amount) per non-NULL account_id.

    last_date is the UTC date of the latest ticket_ts; amount the exact sum of
    non-NULL amounts (reversals subtract), NULL when all are NULL.
    """
    return aggregate_distinct(distinct_tickets(tickets))


def aggregate_distinct(unique: DataFrame) -> DataFrame:
    """The summary of tickets already unique by ticket_id."""
    return (unique.where(F.col("account_id").isNotNull())
            .groupBy("account_id")
            .agg(F.max("ticket_ts").alias("_latest"),
                 F.count(F.lit(1)).alias("num_tickets"),
                 F.sum("amount").alias("amount"))
            .select("account_id", utc_date("_latest").alias("last_date"),
                    F.col("num_tickets").cast("long"),
                    F.col("amount").cast("decimal(28,2)")))


def merge_summaries(base: DataFrame, delta: DataFrame) -> DataFrame:
    """Combine two summaries over disjoint ticket sets, by account_id."""
    b = base.select(*[F.col(c).alias(f"b_{c}") for c in SUMMARY_COLUMNS])
    d = delta.select(*[F.col(c).alias(f"d_{c}") for c in SUMMARY_COLUMNS])
    j = b.join(d, b["b_account_id"] == d["d_account_id"], "full_outer")
    amount = (F.when(F.col("b_amount").isNull(), F.col("d_amount"))
              .when(F.col("d_amount").isNull(), F.col("b_amount"))
              .otherwise(F.col("b_amount") + F.col("d_amount")))
    return j.select(
        F.coalesce("b_account_id", "d_account_id").alias("account_id"),
        F.greatest("b_last_date", "d_last_date").alias("last_date"),
        (F.coalesce("b_num_tickets", F.lit(0)) + F.coalesce("d_num_tickets", F.lit(0)))
        .cast("long").alias("num_tickets"),
        amount.cast("decimal(28,2)").alias("amount"))


def as_account_totals(summary: DataFrame) -> DataFrame:
    """A summary in the account_totals layout, scores NULL (never scored)."""
    return summary.select(
        "account_id", "last_date", "num_tickets", F.col("amount").cast("decimal(28,2)")
        .alias("amount"), *[F.lit(None).cast("int").alias(c)
                            for c in ("r_score", "f_score", "m_score")])


def quarantine_tickets(tickets: DataFrame) -> DataFrame:
    """Ticket rows the summary cannot use or must not count twice, with reason.

    'null_account' and 'null_amount' per row; 'repeated' for the c - 1 extra
    copies of a ticket on c rows. Copies are identical, so one aggregate, reduced
    before the shuffle, counts them and keeps one row per ticket_id; the extras are
    re-created in chunks of at most COPY_CHUNK rows, spread over tasks.
    """
    cols = tickets.columns
    reasons = F.array(
        F.when(F.col("account_id").isNull(), F.lit("null_account")),
        F.when(F.col("amount").isNull(), F.lit("null_amount")))
    nulls = tickets.select(*cols, F.explode(F.filter(reasons, lambda r: r.isNotNull()))
                           .alias("reason"))
    groups = (tickets.where(F.col("ticket_id").isNotNull()).groupBy("ticket_id")
              .agg(F.count(F.lit(1)).alias("_copies"), F.first(F.struct(*cols)).alias("_row"))
              .where(F.col("_copies") > 1))
    extra = F.col("_copies") - 1
    chunks = (groups.select("_row", extra.alias("_extra"),
                            F.explode(F.sequence(F.lit(0).cast("long"),
                                                 F.floor((extra - 1) / COPY_CHUNK).cast("long")))
                            .alias("_chunk"))
              .select("_row", "_chunk", F.least(F.lit(COPY_CHUNK).cast("long"),
                                                F.col("_extra") - F.col("_chunk") * COPY_CHUNK)
                      .alias("_n")))
    repeated = (chunks.repartition(F.col("_row.ticket_id"), F.col("_chunk"))
                .select(F.explode(F.array_repeat(F.col("_row"), F.col("_n").cast("int")))
                        .alias("_r"))
                .select(*[F.col(f"_r.{c}").alias(c) for c in cols],
                        F.lit("repeated").alias("reason")))
    return nulls.unionByName(repeated)
