"""Streaming lookups: answer requests as they arrive from a saved model.

Requests are a file stream joined to one static table, written once per start: every
profile with the best scores that the saved model gives its account. Each batch reads
that table once, and the requests that wait at the start take few batches.
Stream-static joins keep no state, and there is no watermark, so requests
stamped earlier than ones already seen are still answered. The Parquet
sink's commit log plus the checkpoint make each request answered exactly
once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rfmkit.functions.ids import lookup_key
from rfmkit.operators.lookup import profile_keys
from rfmkit.operators.writeback import stored
from rfmkit.plans.lookup_jobs import _KEYED_REQUESTS, best_saved_scores
from rfmkit.session import new_work_path, table_path
from rfmkit.sources.tables import REQUEST_ROLES, read_profiles
from rfmkit.streaming.summary_stream import file_stream

REQUEST_SCHEMA = T.StructType([T.StructField(n, t) for n, t in REQUEST_ROLES.items()])
ANSWER_COLUMNS = ["request_id", "requested_at", "profile_id", "account_id",
                  "r_score", "f_score", "m_score"]


def scored_profiles(profiles: DataFrame, scores: DataFrame) -> DataFrame:
    """Each profile's id and account with the account's scores, NULL where it has none."""
    return (profile_keys(profiles).join(scores, "account_id", "left")
            .select("profile_id", "account_id", "r_score", "f_score", "m_score"))


def answer_stream(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Streaming answers: each request with the scored profile it names, if any."""
    return (requests.join(profiles, lookup_key("id_user") == F.lower("profile_id"), "left")
            .select(*ANSWER_COLUMNS))


def streaming_lookup_scores(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """All requests answered by the stream, read back from its sink.

    With the ``root`` of an earlier run the stream goes on where that run stopped.
    """
    root = root or new_work_path(spark, "lookup_stream")
    requests = file_stream(spark, table_path(base_dir, "lookup_requests"), REQUEST_SCHEMA)
    profiles = stored(scored_profiles(read_profiles(spark, base_dir), best_saved_scores(spark, base_dir)), "scored_profiles")
    query = (answer_stream(requests, profiles)
             .writeStream.format("parquet").outputMode("append")
             .option("path", f"{root}/answers")
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(answer_stream_schema()).parquet(f"{root}/answers")


def answer_stream_schema() -> T.StructType:
    return T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("profile_id", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("r_score", T.IntegerType()),
        T.StructField("f_score", T.IntegerType()),
        T.StructField("m_score", T.IntegerType()),
    ])


STREAMING_LOOKUP_SCORES_SQL = ("""
WITH model AS (SELECT model_id FROM cut_points ORDER BY fitted_at DESC, model_id DESC LIMIT 1),
lim AS (SELECT DISTINCT c.dimension, c.score, c.upper_limit FROM cut_points c JOIN model m
        ON c.model_id = m.model_id),
top AS (SELECT dimension, max(score) AS s FROM lim GROUP BY dimension),
b AS (SELECT account_id,
        CAST(year(last_date) * 10000 + month(last_date) * 100 + day(last_date) AS INTEGER) AS date_key,
        num_tickets, amount FROM account_totals),
sc AS (SELECT account_id,
  CASE WHEN date_key IS NULL THEN NULL ELSE coalesce((SELECT CAST(min(score) AS INTEGER) FROM lim
    WHERE dimension = 'recency' AND upper_limit >= date_key),
    (SELECT CAST(s AS INTEGER) FROM top WHERE dimension = 'recency')) END AS r_score,
  CASE WHEN num_tickets IS NULL THEN NULL ELSE coalesce((SELECT CAST(min(score) AS INTEGER) FROM lim
    WHERE dimension = 'frequency' AND upper_limit >= num_tickets),
    (SELECT CAST(s AS INTEGER) FROM top WHERE dimension = 'frequency')) END AS f_score,
  CASE WHEN amount IS NULL THEN NULL ELSE coalesce((SELECT CAST(min(score) AS INTEGER) FROM lim
    WHERE dimension = 'monetary' AND upper_limit >= amount),
    (SELECT CAST(s AS INTEGER) FROM top WHERE dimension = 'monetary')) END AS m_score
  FROM b),
best AS (SELECT account_id, max(r_score) AS r_score, max(f_score) AS f_score, max(m_score) AS m_score
         FROM sc GROUP BY account_id),
""" + _KEYED_REQUESTS + """
SELECT r.request_id, r.requested_at, r.profile_id, r.account_id, b.r_score, b.f_score, b.m_score
FROM resolved r LEFT JOIN best b ON r.account_id = b.account_id
""")
