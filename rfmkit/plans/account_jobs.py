"""Jobs over the account summary table (``account_totals``).

Each public function takes a SparkSession and the folder that holds the
tables and returns a DataFrame. Jobs that write (scores, quarantine, saved
models) write new snapshots under the session's shared work folder
(``spark.checkpoint.dir``), never over the tables they read.

The ``*_SQL`` constants are expected-result queries in DuckDB's dialect over the
same tables, used by the tests to check the Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rfmkit.functions.dates import day_number, yyyymmdd
from rfmkit.operators import reports
from rfmkit.operators.banding import fit_bands, to_decimal
from rfmkit.operators.random_start import fit_rfm_random_start
from rfmkit.operators.scoring import SCALE, SCORE_OF, RfmModel, fit_rfm, metric_points
from rfmkit.operators.writeback import apply_scores, stored, write_snapshot
from rfmkit.plans.band_sql import (ACCOUNT_POINTS_SQL, bands_sql,
                                   scored_account_totals_sql)
from rfmkit.session import new_work_path, table_path
from rfmkit.sources.tables import (read_account_totals, read_account_totals_with_scores,
                                   read_accounts_table)

SCORED_COLUMNS = ["account_id", "last_date", "date_key", "num_tickets", "amount",
                  "r_score", "f_score", "m_score"]


def _totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_account_totals(spark, base_dir)


def score_totals(spark: SparkSession, base_dir: str, dimensions=("recency", "frequency",
                                                                  "monetary"),
                 date_encoding: str = "yyyymmdd",
                 nulls: str = "skip") -> tuple[DataFrame, RfmModel]:
    """account_totals with date_key and fitted scores (no write)."""
    totals = _totals(spark, base_dir)
    model = fit_rfm(totals, dimensions=dimensions, date_encoding=date_encoding, nulls=nulls)
    scored = model.transform(totals.withColumn("date_key", yyyymmdd("last_date")))
    return scored, model


def write_back(spark: SparkSession, base_dir: str, scored: DataFrame,
               columns=("r_score", "f_score", "m_score"), output_path: str | None = None) -> str:
    """Write the new scores into a fresh snapshot of account_totals; returns its path."""
    target = read_account_totals_with_scores(spark, base_dir)
    updated = apply_scores(target, scored.select("account_id", *columns), columns=columns)
    return write_snapshot(updated, output_path or new_work_path(spark, "account_totals"))


# --- scan, encodings, profile -------------------------------------------------

def account_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key, date, ticket count and amount of every row, typed by role."""
    return read_accounts_table(spark, table_path(base_dir, "account_totals"))


ACCOUNT_SCAN_SQL = """
SELECT CAST(account_id AS BIGINT) AS account_id, CAST(last_date AS DATE) AS last_date,
       CAST(num_tickets AS BIGINT) AS num_tickets, CAST(amount AS DECIMAL(28,2)) AS amount
FROM account_totals
"""


def date_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """last_date as yyyymmdd and as days since 1970-01-01."""
    t = _totals(spark, base_dir)
    return t.select("account_id", "last_date", yyyymmdd("last_date").alias("date_key"),
                    day_number("last_date").alias("day_number"))


DATE_KEY_SQL = """
SELECT account_id, last_date,
       CAST(year(last_date) * 10000 + month(last_date) * 100 + day(last_date) AS INTEGER) AS date_key,
       CAST(last_date - DATE '1970-01-01' AS INTEGER) AS day_number
FROM account_totals
"""


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count, column count and each column's type of account_totals as stored."""
    return reports.table_profile(spark.read.parquet(table_path(base_dir, "account_totals")))


def validate_account_totals(spark: SparkSession, base_dir: str,
                            quarantine_path: str | None = None) -> DataFrame:
    """Rows scoring cannot take as they are, one per row and reason.

    Reasons: null_last_date, null_num_tickets, null_amount, and
    repeated_account for every row of an account_id on several rows. The
    rows are written to a quarantine table.
    """
    t = _totals(spark, base_dir)
    counts = t.groupBy("account_id").agg(F.count(F.lit(1)).alias("_rows"))
    repeated = stored(counts.where(F.col("_rows") > 1).select("account_id"), "repeated_accounts")
    reasons = F.array(
        F.when(F.col("last_date").isNull(), F.lit("null_last_date")),
        F.when(F.col("num_tickets").isNull(), F.lit("null_num_tickets")),
        F.when(F.col("amount").isNull(), F.lit("null_amount")))
    nulls = (t.select("account_id", "last_date", "num_tickets", "amount",
                      F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason")))
    dup = (t.join(repeated, "account_id", "left_semi")
           .select("account_id", "last_date", "num_tickets", "amount",
                   F.lit("repeated_account").alias("reason")))
    out = nulls.unionByName(dup)
    path = quarantine_path or new_work_path(spark, "account_totals_quarantine")
    write_snapshot(out, path)
    return spark.read.parquet(path)


ACCOUNT_TOTALS_VALIDATION_SQL = """
SELECT account_id, last_date, num_tickets, amount, 'null_last_date' AS reason
FROM account_totals WHERE last_date IS NULL
UNION ALL SELECT account_id, last_date, num_tickets, amount, 'null_num_tickets'
FROM account_totals WHERE num_tickets IS NULL
UNION ALL SELECT account_id, last_date, num_tickets, amount, 'null_amount'
FROM account_totals WHERE amount IS NULL
UNION ALL SELECT account_id, last_date, num_tickets, amount, 'repeated_account'
FROM account_totals WHERE account_id IN
  (SELECT account_id FROM account_totals GROUP BY account_id HAVING count(*) > 1)
"""


# --- scoring ------------------------------------------------------------------

def rfm_scores(spark: SparkSession, base_dir: str, output_path: str | None = None,
               nulls: str = "skip") -> DataFrame:
    """Score every row 1-5 on the three metrics and write the scores back.

    All three fits finish before the single write of all three scores. The table
    with its new scores goes to ``output_path``, which must not exist yet (default: a
    new folder under the work folder). With nulls='error' a NULL metric stops the job
    before anything is written.
    """
    scored, _model = score_totals(spark, base_dir, nulls=nulls)
    write_back(spark, base_dir, scored, output_path=output_path)
    return scored.select(*SCORED_COLUMNS)


SCORED = scored_account_totals_sql()

RFM_SCORES_SQL = SCORED + """
SELECT account_id, last_date, date_key, num_tickets, amount, r_score, f_score, m_score FROM scored
"""


def recency_score(spark: SparkSession, base_dir: str, output_path: str | None = None, nulls: str = "skip") -> DataFrame:
    """Recency score alone (last date as yyyymmdd); writes r_score back, with the options of ``rfm_scores``."""
    scored, _ = score_totals(spark, base_dir, dimensions=("recency",), nulls=nulls)
    write_back(spark, base_dir, scored, columns=("r_score",), output_path=output_path)
    return scored.select("account_id", "last_date", "date_key", "r_score")


RECENCY_SCORE_SQL = SCORED + "SELECT account_id, last_date, date_key, r_score FROM scored"


def frequency_score(spark: SparkSession, base_dir: str, output_path: str | None = None, nulls: str = "skip") -> DataFrame:
    """Frequency score alone; writes f_score back, with the options of ``rfm_scores``."""
    scored, _ = score_totals(spark, base_dir, dimensions=("frequency",), nulls=nulls)
    write_back(spark, base_dir, scored, columns=("f_score",), output_path=output_path)
    return scored.select("account_id", "num_tickets", "f_score")


FREQUENCY_SCORE_SQL = SCORED + "SELECT account_id, num_tickets, f_score FROM scored"


def monetary_score(spark: SparkSession, base_dir: str, output_path: str | None = None, nulls: str = "skip") -> DataFrame:
    """Monetary score alone; writes m_score, and no other score, back, with the options of ``rfm_scores``."""
    scored, _ = score_totals(spark, base_dir, dimensions=("monetary",), nulls=nulls)
    write_back(spark, base_dir, scored, columns=("m_score",), output_path=output_path)
    return scored.select("account_id", "amount", "m_score")


MONETARY_SCORE_SQL = SCORED + "SELECT account_id, amount, m_score FROM scored"


def recency_score_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency score with the date measured in days since 1970-01-01."""
    totals = _totals(spark, base_dir)
    model = fit_rfm(totals, dimensions=("recency",), date_encoding="days")
    return (model.transform(totals)
            .select("account_id", "last_date", day_number("last_date").alias("day_number"),
                    "r_score"))


_DAY_POINTS = """SELECT 'recency' AS dimension, CAST(last_date - DATE '1970-01-01' AS BIGINT) AS value
  FROM account_totals WHERE last_date IS NOT NULL"""

RECENCY_SCORE_DAYS_SQL = "WITH " + bands_sql(_DAY_POINTS) + """,
lim AS (SELECT score, CAST(upper_limit_units AS DOUBLE) AS u FROM band_limits),
base AS (SELECT account_id, last_date, CAST(last_date - DATE '1970-01-01' AS INTEGER) AS day_number
         FROM account_totals)
SELECT account_id, last_date, day_number,
       CASE WHEN day_number IS NULL THEN NULL ELSE
         (SELECT CAST(min(score) AS INTEGER) FROM lim WHERE u >= day_number) END AS r_score
FROM base
"""


def metric_clusters(spark: SparkSession, base_dir: str, dimension: str = "frequency",
                    k: int = 5) -> DataFrame:
    """Cluster number 0..k'-1 of each row on one metric, lowest values first."""
    totals = _totals(spark, base_dir)
    model = fit_rfm(totals, k=k, dimensions=(dimension,))
    score = model.score_column(dimension)
    value = {"recency": yyyymmdd("last_date"), "frequency": F.col("num_tickets"),
             "monetary": F.col("amount")}[dimension]
    return (totals.where(value.isNotNull())
            .select("account_id", value.cast("decimal(28,2)").alias("value"),
                    (score - 1).cast("int").alias("cluster")))


METRIC_CLUSTERS_SQL = SCORED + """
SELECT account_id, CAST(num_tickets AS DECIMAL(28,2)) AS value, CAST(f_score - 1 AS INTEGER) AS cluster
FROM scored WHERE num_tickets IS NOT NULL
"""


def band_limits(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Fitted bands per metric with their size; saved as a cut_points model."""
    totals = _totals(spark, base_dir)
    model = fit_rfm(totals)
    model.save(spark, model_path or new_work_path(spark, "cut_points"))
    return model.limits_frame(spark)


CLUSTER_LIMITS_SQL = "WITH " + bands_sql(ACCOUNT_POINTS_SQL.format(table="account_totals")) + """,
pts2 AS (SELECT dimension, value FROM pts),
lim AS (SELECT dimension, score, upper_limit_units AS u,
               lag(upper_limit_units) OVER (PARTITION BY dimension ORDER BY score) AS l
        FROM band_limits)
SELECT l.dimension, CAST(l.score AS INTEGER) AS score,
       CAST(CASE WHEN l.dimension = 'monetary' THEN l.l / 100.0 ELSE l.l END AS DECIMAL(28,2)) AS lower_limit,
       CAST(CASE WHEN l.dimension = 'monetary' THEN l.u / 100.0 ELSE l.u END AS DECIMAL(28,2)) AS upper_limit,
       CAST((SELECT count(*) FROM pts2 p WHERE p.dimension = l.dimension AND p.value <= l.u
             AND (l.l IS NULL OR p.value > l.l)) AS BIGINT) AS accounts
FROM lim l
"""


def merge_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Join the three separately scored row sets on their four base columns.

    NULL matches NULL, so d rows that are equal in the four columns yield d*d*d rows, as a
    merge of three frames does. Equal rows have equal scores, so they are counted and the result
    is written out from the counts: no join, and each of the d rows grows to d*d in a place of its own.
    """
    scored, _ = score_totals(spark, base_dir)
    columns = ["account_id", "date_key", "num_tickets", "amount", *SCORE_OF.values()]
    equal = stored(scored.groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows")), "equal_accounts")
    each = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_rows")))
    repeated = equal.where("_rows > 1").select("*", each.alias("_first")).repartition("account_id", "_first")
    merged = repeated.select("*", each.alias("_second")).select(*columns, each.alias("_third")).select(*columns)
    return equal.where("_rows = 1").select(*columns).union(merged)


MERGE_SCORES_SQL = SCORED + """,
r AS (SELECT account_id, date_key, num_tickets, amount, r_score FROM scored),
f AS (SELECT account_id, date_key, num_tickets, amount, f_score FROM scored),
m AS (SELECT account_id, date_key, num_tickets, amount, m_score FROM scored)
SELECT r.account_id, r.date_key, r.num_tickets, r.amount, r.r_score, f.f_score, m.m_score
FROM r JOIN f ON r.account_id IS NOT DISTINCT FROM f.account_id
  AND r.date_key IS NOT DISTINCT FROM f.date_key AND r.num_tickets IS NOT DISTINCT FROM f.num_tickets
  AND r.amount IS NOT DISTINCT FROM f.amount
JOIN m ON r.account_id IS NOT DISTINCT FROM m.account_id
  AND r.date_key IS NOT DISTINCT FROM m.date_key AND r.num_tickets IS NOT DISTINCT FROM m.num_tickets
  AND r.amount IS NOT DISTINCT FROM m.amount
"""


def approx_rfm_limits(spark: SparkSession, base_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Bands per metric whose squared error is provably within ``tolerance``.

    Refinement stops once the best split found is within that fraction of a
    lower bound on the optimum, which saves jobs on very large tables.
    """
    totals = _totals(spark, base_dir)
    fits = fit_bands(metric_points(totals), k=5, tolerance=tolerance,
                     dimensions=["recency", "frequency", "monetary"])
    rows = []
    for dim, fit in fits.items():
        for i, (lim, w) in enumerate(zip(fit.limits, fit.weights), start=1):
            rows.append((dim, i, to_decimal(lim, SCALE[dim]), w))
    schema = T.StructType([T.StructField("dimension", T.StringType()),
                           T.StructField("score", T.IntegerType()),
                           T.StructField("upper_limit", T.DecimalType(28, 2)),
                           T.StructField("accounts", T.LongType())])
    return spark.createDataFrame(rows, schema)


def rfm_scores_random_start(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Scores from a seeded random-start MLlib k-means per metric."""
    totals = _totals(spark, base_dir)
    model = fit_rfm_random_start(totals, seed=seed)
    scored = model.transform(totals.withColumn("date_key", yyyymmdd("last_date")))
    return scored.select(*SCORED_COLUMNS)


# --- reports ------------------------------------------------------------------

def score_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per score on each dimension after the five-band fit."""
    scored, _ = score_totals(spark, base_dir)
    return reports.score_distribution(scored)


SCORE_DISTRIBUTION_SQL = SCORED + """,
long AS (SELECT 'recency' AS dimension, r_score AS score FROM scored
         UNION ALL SELECT 'frequency', f_score FROM scored
         UNION ALL SELECT 'monetary', m_score FROM scored)
SELECT dimension, CAST(score AS INTEGER) AS score, CAST(count(*) AS BIGINT) AS accounts
FROM long WHERE score IS NOT NULL GROUP BY dimension, score
"""


def score_distribution_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-score counts as one row per dimension, score_1..score_5."""
    scored, _ = score_totals(spark, base_dir)
    return reports.distribution_wide(scored)


SCORE_DISTRIBUTION_WIDE_SQL = SCORED + """,
long AS (SELECT 'recency' AS dimension, r_score AS score FROM scored
         UNION ALL SELECT 'frequency', f_score FROM scored
         UNION ALL SELECT 'monetary', m_score FROM scored)
SELECT dimension,
  CAST(count(*) FILTER (WHERE score = 1) AS BIGINT) AS score_1,
  CAST(count(*) FILTER (WHERE score = 2) AS BIGINT) AS score_2,
  CAST(count(*) FILTER (WHERE score = 3) AS BIGINT) AS score_3,
  CAST(count(*) FILTER (WHERE score = 4) AS BIGINT) AS score_4,
  CAST(count(*) FILTER (WHERE score = 5) AS BIGINT) AS score_5
FROM long GROUP BY dimension
"""


def recency_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and date_key range per recency score."""
    scored, _ = score_totals(spark, base_dir, dimensions=("recency",))
    out = reports.score_ranges(scored, "date_key", "r_score")
    return out.select("r_score", "accounts", F.col("lowest").cast("int").alias("lowest_date_key"),
                      F.col("highest").cast("int").alias("highest_date_key"))


RECENCY_ANALYSIS_SQL = SCORED + """
SELECT r_score, CAST(count(*) AS BIGINT) AS accounts, CAST(min(date_key) AS INTEGER) AS lowest_date_key,
       CAST(max(date_key) AS INTEGER) AS highest_date_key
FROM scored WHERE date_key IS NOT NULL GROUP BY r_score
"""


def frequency_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and ticket-count range per frequency score."""
    scored, _ = score_totals(spark, base_dir, dimensions=("frequency",))
    out = reports.score_ranges(scored, "num_tickets", "f_score")
    return out.select("f_score", "accounts", F.col("lowest").cast("long").alias("lowest_tickets"),
                      F.col("highest").cast("long").alias("highest_tickets"))


FREQUENCY_ANALYSIS_SQL = SCORED + """
SELECT f_score, CAST(count(*) AS BIGINT) AS accounts, CAST(min(num_tickets) AS BIGINT) AS lowest_tickets,
       CAST(max(num_tickets) AS BIGINT) AS highest_tickets
FROM scored WHERE num_tickets IS NOT NULL GROUP BY f_score
"""


def monetary_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and amount range per monetary score."""
    scored, _ = score_totals(spark, base_dir, dimensions=("monetary",))
    out = reports.score_ranges(scored, "amount", "m_score")
    return out.select("m_score", "accounts",
                      F.col("lowest").cast("decimal(18,2)").alias("lowest_amount"),
                      F.col("highest").cast("decimal(18,2)").alias("highest_amount"))


MONETARY_ANALYSIS_SQL = SCORED + """
SELECT m_score, CAST(count(*) AS BIGINT) AS accounts, CAST(min(amount) AS DECIMAL(18,2)) AS lowest_amount,
       CAST(max(amount) AS DECIMAL(18,2)) AS highest_amount
FROM scored WHERE amount IS NOT NULL GROUP BY m_score
"""


def lowest_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five rows with the lowest value per metric, ties by account_id."""
    t = _totals(spark, base_dir).withColumn("date_key", yyyymmdd("last_date"))
    return reports.lowest_per_dimension(t, 5)


LOWEST_ACCOUNTS_SQL = """
WITH long AS (
  SELECT 'recency' AS dimension, account_id,
         CAST(year(last_date) * 10000 + month(last_date) * 100 + day(last_date) AS DECIMAL(28,2)) AS value
  FROM account_totals WHERE last_date IS NOT NULL
  UNION ALL SELECT 'frequency', account_id, CAST(num_tickets AS DECIMAL(28,2)) FROM account_totals
  WHERE num_tickets IS NOT NULL
  UNION ALL SELECT 'monetary', account_id, CAST(amount AS DECIMAL(28,2)) FROM account_totals
  WHERE amount IS NOT NULL),
ranked AS (SELECT dimension, CAST(row_number() OVER (PARTITION BY dimension ORDER BY value, account_id)
                  AS INTEGER) AS rank, account_id, value FROM long)
SELECT * FROM ranked WHERE rank <= 5
"""


def cluster_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row's value on each metric with its band, for scatter plots."""
    scored, _ = score_totals(spark, base_dir)
    return (reports.long_scores(scored).where(F.col("value").isNotNull())
            .select("account_id", "dimension", "value", "score"))


CLUSTER_POINTS_SQL = SCORED + """
SELECT account_id, 'recency' AS dimension, CAST(date_key AS DECIMAL(28,2)) AS value, r_score AS score
FROM scored WHERE date_key IS NOT NULL
UNION ALL SELECT account_id, 'frequency', CAST(num_tickets AS DECIMAL(28,2)), f_score FROM scored
WHERE num_tickets IS NOT NULL
UNION ALL SELECT account_id, 'monetary', CAST(amount AS DECIMAL(28,2)), m_score FROM scored
WHERE amount IS NOT NULL
"""


def score_members(spark: SparkSession, base_dir: str, dimension: str = "recency",
                  score: int = 1) -> DataFrame:
    """Scored rows with one chosen score on one chosen dimension."""
    scored, _ = score_totals(spark, base_dir)
    return scored.where(F.col(SCORE_OF[dimension]) == F.lit(score)).select(*SCORED_COLUMNS)


SCORE_MEMBERS_SQL = SCORED + """
SELECT account_id, last_date, date_key, num_tickets, amount, r_score, f_score, m_score
FROM scored WHERE r_score = 1
"""


def rfm_cell_members(spark: SparkSession, base_dir: str, r: int = 1, f: int = 1,
                     m: int = 1) -> DataFrame:
    """Scored rows in one (r, f, m) score cell."""
    scored, _ = score_totals(spark, base_dir)
    return (scored.where((F.col("r_score") == r) & (F.col("f_score") == f)
                         & (F.col("m_score") == m)).select(*SCORED_COLUMNS))


RFM_CELL_MEMBERS_SQL = SCORED + """
SELECT account_id, last_date, date_key, num_tickets, amount, r_score, f_score, m_score
FROM scored WHERE r_score = 1 AND f_score = 1 AND m_score = 1
"""


def minmax_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each metric scaled to [0, 1] by its minimum and maximum."""
    t = _totals(spark, base_dir).withColumn("date_key", yyyymmdd("last_date"))
    return reports.minmax_normalize(t, ["date_key", "num_tickets", "amount"])


MINMAX_NORMALIZE_SQL = """
WITH b AS (SELECT account_id,
  CAST(year(last_date) * 10000 + month(last_date) * 100 + day(last_date) AS DOUBLE) AS x1,
  CAST(num_tickets AS DOUBLE) AS x2, CAST(amount AS DOUBLE) AS x3 FROM account_totals),
s AS (SELECT min(x1) a1, max(x1) b1, min(x2) a2, max(x2) b2, min(x3) a3, max(x3) b3 FROM b)
SELECT account_id,
  CASE WHEN b1 > a1 THEN (x1 - a1) / (b1 - a1) END AS date_key_norm,
  CASE WHEN b2 > a2 THEN (x2 - a2) / (b2 - a2) END AS num_tickets_norm,
  CASE WHEN b3 > a3 THEN (x3 - a3) / (b3 - a3) END AS amount_norm
FROM b, s
"""


def score_change_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per old (stored) and new score on each dimension."""
    stored = read_account_totals_with_scores(spark, base_dir)
    renamed = stored.select("account_id", "last_date", "num_tickets", "amount",
                            *[F.col(c).alias(f"old_{c}") for c in ("r_score", "f_score",
                                                                     "m_score")])
    model = fit_rfm(renamed)
    scored = model.transform(renamed)
    return reports.score_changes(stored, scored)


SCORE_CHANGE_REPORT_SQL = SCORED + """,
long AS (SELECT 'recency' AS dimension, old_r AS old_score, r_score AS new_score FROM scored
         UNION ALL SELECT 'frequency', old_f, f_score FROM scored
         UNION ALL SELECT 'monetary', old_m, m_score FROM scored)
SELECT dimension, CAST(old_score AS INTEGER) AS old_score, CAST(new_score AS INTEGER) AS new_score,
       CAST(count(*) AS BIGINT) AS accounts
FROM long GROUP BY dimension, old_score, new_score
"""


def score_write_back(spark: SparkSession, base_dir: str) -> DataFrame:
    """account_totals after writing the new scores back by account_id."""
    scored, _ = score_totals(spark, base_dir)
    path = write_back(spark, base_dir, scored)
    return spark.read.parquet(path)


SCORE_WRITE_BACK_SQL = SCORED + """,
best AS (SELECT account_id, max(r_score) AS r, max(f_score) AS f, max(m_score) AS m
         FROM scored GROUP BY account_id)
SELECT t.account_id, t.last_date, t.num_tickets, t.amount,
       CAST(CASE WHEN b.account_id IS NULL THEN t.r_score ELSE b.r END AS INTEGER) AS r_score,
       CAST(CASE WHEN b.account_id IS NULL THEN t.f_score ELSE b.f END AS INTEGER) AS f_score,
       CAST(CASE WHEN b.account_id IS NULL THEN t.m_score ELSE b.m END AS INTEGER) AS m_score
FROM account_totals t LEFT JOIN best b ON t.account_id = b.account_id
"""
