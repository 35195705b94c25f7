"""Jobs that answer profile lookups and score with fitted or saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmkit.functions.dates import yyyymmdd
from rfmkit.operators.lookup import invalid_requests, lookup_profile, resolve_requests
from rfmkit.operators.scoring import RfmModel
from rfmkit.operators.writeback import best_scores_per_key, stored, write_snapshot
from rfmkit.plans.account_jobs import SCORED, score_totals
from rfmkit.session import new_work_path, table_path
from rfmkit.sources.tables import (read_account_totals, read_cut_points, read_lookup_requests,
                                   read_profiles)

SCORES = ["r_score", "f_score", "m_score"]
# Tasks over which the lookups of one account are spread.
SPREAD = 16


def first_requested_id(spark: SparkSession, base_dir: str) -> str | None:
    """The id typed in the earliest request."""
    row = (read_lookup_requests(spark, base_dir).orderBy("request_id")
           .select("id_user").first())
    return None if row is None else row["id_user"]


def account_lookup(spark: SparkSession, base_dir: str, id_text: str | None) -> DataFrame:
    """The profile whose id equals id_text (trimmed, case ignored); none for a null or unknown id."""
    return lookup_profile(read_profiles(spark, base_dir), id_text)


def first_request_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile that the earliest lookup request asks for."""
    return account_lookup(spark, base_dir, first_requested_id(spark, base_dir))


ACCOUNT_LOOKUP_SQL = r"""
WITH q AS (SELECT lower(regexp_replace(id_user, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS k
           FROM lookup_requests ORDER BY request_id LIMIT 1)
SELECT a.id, a.account_id, a.product, a.status, a.branch, a.opened_on, a.updated_at
FROM accounts a, q WHERE q.k <> '' AND lower(a.id) = q.k
"""


def lookup_requests_resolve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request with the profile and account it names."""
    return resolve_requests(read_lookup_requests(spark, base_dir), read_profiles(spark, base_dir))


_KEYED_REQUESTS = r"""
req AS (SELECT request_id, requested_at, id_user,
        NULLIF(lower(regexp_replace(id_user, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')), '') AS k
        FROM lookup_requests),
prof AS (SELECT lower(id) AS k, min(id) AS profile_id, arg_min(account_id, id) AS account_id
         FROM accounts GROUP BY lower(id)),
resolved AS (SELECT r.request_id, r.requested_at, r.id_user, p.profile_id, p.account_id,
                    p.profile_id IS NOT NULL AS matched
             FROM req r LEFT JOIN prof p ON r.k = p.k)
"""

LOOKUP_REQUESTS_RESOLVE_SQL = "WITH " + _KEYED_REQUESTS + "SELECT * FROM resolved"


def lookup_request_validation(spark: SparkSession, base_dir: str,
                              quarantine_path: str | None = None) -> DataFrame:
    """Requests with a missing, malformed or unknown id; written to quarantine."""
    bad = invalid_requests(read_lookup_requests(spark, base_dir), read_profiles(spark, base_dir))
    path = write_snapshot(bad, quarantine_path or new_work_path(spark, "lookup_quarantine"))
    return spark.read.parquet(path)


LOOKUP_REQUEST_VALIDATION_SQL = r"""
WITH t AS (SELECT request_id, id_user,
           regexp_replace(id_user, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS t FROM lookup_requests),
c AS (SELECT request_id, id_user, t,
  CASE WHEN id_user IS NULL THEN 'null' WHEN length(t) = 0 THEN 'empty'
       WHEN NOT regexp_full_match(t, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}')
       THEN 'malformed'
       WHEN NOT EXISTS (SELECT 1 FROM accounts a WHERE lower(a.id) = lower(t)) THEN 'unknown' END AS reason
  FROM t)
SELECT request_id, id_user, reason FROM c WHERE reason IS NOT NULL
"""


def _best_fitted_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    scored, _ = score_totals(spark, base_dir)
    return best_scores_per_key(scored.select("account_id", *SCORES)).drop("_scored")


def predict_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request answered with the fitted scores of the requested account; nothing is written.

    Spark does not split a busy key beside an aggregate, so the requests of each account are
    dealt to SPREAD tasks that each get its scores.
    """
    resolved = lookup_requests_resolve(spark, base_dir).withColumn("_task", F.pmod("request_id", F.lit(SPREAD)).cast("int"))
    best = _best_fitted_scores(spark, base_dir).withColumn("_task", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return (resolved.join(best, ["account_id", "_task"], "left")
            .select("request_id", "profile_id", "account_id", *SCORES))


_BEST_FITTED = """,
best AS (SELECT account_id, max(r_score) AS r_score, max(f_score) AS f_score, max(m_score) AS m_score
         FROM scored GROUP BY account_id)
"""

PREDICT_RFM_SQL = (SCORED + _BEST_FITTED + "," + _KEYED_REQUESTS + """
SELECT r.request_id, r.profile_id, r.account_id, b.r_score, b.f_score, b.m_score
FROM resolved r LEFT JOIN best b ON r.account_id = b.account_id
""")


def profile_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every profile with its account's current fitted scores."""
    profiles = read_profiles(spark, base_dir)
    best = stored(_best_fitted_scores(spark, base_dir), "best_scores")
    return (profiles.join(best, "account_id", "left")
            .select("id", "account_id", "product", "status", *SCORES))


PROFILE_SCORES_SQL = SCORED + _BEST_FITTED + """
SELECT a.id, a.account_id, a.product, a.status, b.r_score, b.f_score, b.m_score
FROM accounts a LEFT JOIN best b ON a.account_id = b.account_id
"""


def saved_model(spark: SparkSession, base_dir: str, model_id: int | None = None) -> RfmModel:
    """A model from cut_points; by default the one fitted last."""
    return RfmModel.from_cut_points(read_cut_points(spark, table_path(base_dir, "cut_points")),
                                    model_id)


def _score_saved(spark: SparkSession, base_dir: str, clamp: bool,
                 model_id: int | None) -> DataFrame:
    model = saved_model(spark, base_dir, model_id)
    totals = read_account_totals(spark, base_dir).withColumn("date_key", yyyymmdd("last_date"))
    cols = {}
    for dim, name in (("recency", "r_score"), ("frequency", "f_score"), ("monetary", "m_score")):
        cols[name] = (model.score_column(dim, clamp=clamp) if dim in model.limits
                      else F.lit(None).cast("int"))
    return totals.withColumns(cols).select("account_id", "date_key", "num_tickets", "amount",
                                           *SCORES)


def score_by_limits(spark: SparkSession, base_dir: str, model_id: int | None = None) -> DataFrame:
    """Every row scored against a saved model; values above the top limit score NULL."""
    return _score_saved(spark, base_dir, clamp=False, model_id=model_id)


def score_with_saved_model(spark: SparkSession, base_dir: str,
                           model_id: int | None = None) -> DataFrame:
    """Every row scored against a saved model; values above the top limit get the top score."""
    return _score_saved(spark, base_dir, clamp=True, model_id=model_id)


_SAVED_LIMITS = """
WITH model AS (SELECT model_id FROM cut_points ORDER BY fitted_at DESC, model_id DESC LIMIT 1),
lim AS (SELECT DISTINCT c.dimension, c.score, c.upper_limit FROM cut_points c JOIN model m
        ON c.model_id = m.model_id),
top AS (SELECT dimension, max(score) AS s FROM lim GROUP BY dimension),
b AS (SELECT account_id,
        CAST(year(last_date) * 10000 + month(last_date) * 100 + day(last_date) AS INTEGER) AS date_key,
        num_tickets, amount FROM account_totals)
"""


def _saved_score_expr(value: str, dim: str, clamp: bool) -> str:
    found = (f"(SELECT CAST(min(score) AS INTEGER) FROM lim WHERE dimension = '{dim}' "
             f"AND upper_limit >= {value})")
    if clamp:
        found = f"coalesce({found}, (SELECT CAST(s AS INTEGER) FROM top WHERE dimension = '{dim}'))"
    return f"CASE WHEN {value} IS NULL THEN NULL ELSE {found} END"


def _saved_sql(clamp: bool) -> str:
    return (_SAVED_LIMITS + "SELECT account_id, date_key, num_tickets, amount, "
            + _saved_score_expr("date_key", "recency", clamp) + " AS r_score, "
            + _saved_score_expr("num_tickets", "frequency", clamp) + " AS f_score, "
            + _saved_score_expr("amount", "monetary", clamp) + " AS m_score FROM b")


SCORE_BY_LIMITS_SQL = _saved_sql(clamp=False)
SCORE_WITH_SAVED_MODEL_SQL = _saved_sql(clamp=True)


def best_saved_scores(spark: SparkSession, base_dir: str,
                      model_id: int | None = None) -> DataFrame:
    """Per account, the highest saved-model score per dimension (top clamped)."""
    scored = score_with_saved_model(spark, base_dir, model_id)
    return stored(best_scores_per_key(scored.select("account_id", *SCORES)).drop("_scored"), "best_scores")


def score_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every account_totals row scored under each saved model, side by side.

    One row per input row and model, with that model's scores (values above a
    model's top limit get its top score). The limits of all models, a few numbers
    each, are one constant of a single projection: one scan, no join.
    """
    cut_points = read_cut_points(spark, table_path(base_dir, "cut_points"))
    metrics = {"recency": "date_key", "frequency": "num_tickets", "monetary": "amount"}
    models = cut_points.groupBy("model_id").agg(*[
        F.array_sort(F.collect_set(F.when(F.col("dimension") == d, F.col("upper_limit")))).alias(d)
        for d in metrics])
    text = models.agg(F.to_json(F.collect_list(F.struct("*")))).first()[0]
    if text == "[]":
        raise ValueError("no saved model to score with")
    constant = F.from_json(F.lit(text), "array<struct<model_id: bigint, "
                           + ", ".join(f"{d}: array<decimal(28,2)>" for d in metrics) + ">>")
    rows = (read_account_totals(spark, base_dir).withColumn("date_key", yyyymmdd("last_date"))
            .select("account_id", *metrics.values(), F.inline(constant)))

    def score(dimension: str, metric: str):
        below = F.size(F.filter(dimension, lambda limit: limit < F.col(metric)))
        return F.when(F.col(metric).isNotNull() & (F.size(dimension) > 0),
                      F.least(below + 1, F.size(dimension)))

    return rows.select("account_id", "model_id",
                       *[score(d, m).alias(name) for (d, m), name in zip(metrics.items(), SCORES)])


SCORE_HISTORY_SQL = """
WITH lim AS (SELECT DISTINCT model_id, dimension, score, upper_limit FROM cut_points),
top AS (SELECT model_id, dimension, max(score) AS s FROM lim GROUP BY model_id, dimension),
b AS (SELECT account_id,
        CAST(year(last_date) * 10000 + month(last_date) * 100 + day(last_date) AS INTEGER) AS date_key,
        num_tickets, amount FROM account_totals),
m AS (SELECT DISTINCT model_id FROM cut_points)
SELECT b.account_id, CAST(m.model_id AS BIGINT) AS model_id,
  CASE WHEN b.date_key IS NULL THEN NULL ELSE coalesce(
    (SELECT CAST(min(score) AS INTEGER) FROM lim l WHERE l.model_id = m.model_id
       AND l.dimension = 'recency' AND l.upper_limit >= b.date_key),
    (SELECT CAST(s AS INTEGER) FROM top t WHERE t.model_id = m.model_id
       AND t.dimension = 'recency')) END AS r_score,
  CASE WHEN b.num_tickets IS NULL THEN NULL ELSE coalesce(
    (SELECT CAST(min(score) AS INTEGER) FROM lim l WHERE l.model_id = m.model_id
       AND l.dimension = 'frequency' AND l.upper_limit >= b.num_tickets),
    (SELECT CAST(s AS INTEGER) FROM top t WHERE t.model_id = m.model_id
       AND t.dimension = 'frequency')) END AS f_score,
  CASE WHEN b.amount IS NULL THEN NULL ELSE coalesce(
    (SELECT CAST(min(score) AS INTEGER) FROM lim l WHERE l.model_id = m.model_id
       AND l.dimension = 'monetary' AND l.upper_limit >= b.amount),
    (SELECT CAST(s AS INTEGER) FROM top t WHERE t.model_id = m.model_id
       AND t.dimension = 'monetary')) END AS m_score
FROM b CROSS JOIN m
"""
