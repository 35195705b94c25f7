"""Expected-result SQL (DuckDB dialect) for the least-squares bands.

``bands_sql(points)`` gives a WITH-list whose relation ``band_limits``
(dimension, score, upper_limit_units) holds the exact optimum computed by a
plain dynamic programme over every distinct value: O(k n^2) pairs, suited
to checking the Spark jobs on small tables, not to production.

``points`` must be a SELECT of (dimension, value) with integer values and
no NULLs. Costs use exact 128-bit integer sums; ties within a relative
1e-12 go to the smallest limits, lowest band first, as in the Spark fit.
"""

from __future__ import annotations

BANDS_SQL_TEMPLATE = """
pts AS ({points}),
vals AS (SELECT dimension, CAST(value AS HUGEINT) AS value, CAST(count(*) AS HUGEINT) AS w
         FROM pts GROUP BY dimension, value),
idx AS (
  SELECT dimension, value, w,
         row_number() OVER (PARTITION BY dimension ORDER BY value) AS i,
         sum(w) OVER (PARTITION BY dimension ORDER BY value) AS cw,
         sum(w * value) OVER (PARTITION BY dimension ORDER BY value) AS cs,
         sum(w * value * value) OVER (PARTITION BY dimension ORDER BY value) AS css
  FROM vals),
dims AS (SELECT dimension, max(i) AS n, least({k}, max(i)) AS k FROM idx GROUP BY dimension),
pref AS (
  SELECT dimension, 0 AS i, CAST(0 AS HUGEINT) AS cw, CAST(0 AS HUGEINT) AS cs,
         CAST(0 AS HUGEINT) AS css FROM dims
  UNION ALL SELECT dimension, i, cw, cs, css FROM idx),
seg AS (
  SELECT p.dimension, p.i AS a, q.i AS b,
         greatest(CAST((q.cw - p.cw) * (q.css - p.css) - (q.cs - p.cs) * (q.cs - p.cs) AS DOUBLE)
                  / CAST(q.cw - p.cw AS DOUBLE), 0.0) AS cost
  FROM pref p JOIN pref q ON p.dimension = q.dimension AND p.i < q.i),
g1 AS (SELECT s.dimension, s.a, s.cost AS g FROM seg s JOIN dims d
       ON s.dimension = d.dimension AND s.b = d.n),
g2 AS (SELECT s.dimension, s.a, min(s.cost + g.g) AS g FROM seg s JOIN g1 g
       ON s.dimension = g.dimension AND s.b = g.a GROUP BY s.dimension, s.a),
g3 AS (SELECT s.dimension, s.a, min(s.cost + g.g) AS g FROM seg s JOIN g2 g
       ON s.dimension = g.dimension AND s.b = g.a GROUP BY s.dimension, s.a),
g4 AS (SELECT s.dimension, s.a, min(s.cost + g.g) AS g FROM seg s JOIN g3 g
       ON s.dimension = g.dimension AND s.b = g.a GROUP BY s.dimension, s.a),
g5 AS (SELECT s.dimension, s.a, min(s.cost + g.g) AS g FROM seg s JOIN g4 g
       ON s.dimension = g.dimension AND s.b = g.a GROUP BY s.dimension, s.a),
gall AS (SELECT 1 AS j, * FROM g1 UNION ALL SELECT 2, * FROM g2 UNION ALL
         SELECT 3, * FROM g3 UNION ALL SELECT 4, * FROM g4 UNION ALL SELECT 5, * FROM g5),
opt AS (SELECT d.dimension, d.n, d.k, g.g AS total,
               g.g + 1e-12 * greatest(abs(g.g), 1.0) AS budget
        FROM dims d JOIN gall g ON g.dimension = d.dimension AND g.j = d.k AND g.a = 0),
step1 AS (
  SELECT o.dimension, min(s.b) AS b FROM opt o
  JOIN seg s ON s.dimension = o.dimension AND s.a = 0
  JOIN gall g ON g.dimension = o.dimension AND g.j = o.k - 1 AND g.a = s.b
  WHERE o.k >= 2 AND s.cost + g.g <= o.budget GROUP BY o.dimension),
spent1 AS (SELECT t.dimension, t.b, s.cost AS spent FROM step1 t
           JOIN seg s ON s.dimension = t.dimension AND s.a = 0 AND s.b = t.b),
step2 AS (
  SELECT o.dimension, min(s.b) AS b FROM opt o JOIN spent1 p ON p.dimension = o.dimension
  JOIN seg s ON s.dimension = o.dimension AND s.a = p.b
  JOIN gall g ON g.dimension = o.dimension AND g.j = o.k - 2 AND g.a = s.b
  WHERE o.k >= 3 AND p.spent + s.cost + g.g <= o.budget GROUP BY o.dimension),
spent2 AS (SELECT t.dimension, t.b, p.spent + s.cost AS spent FROM step2 t
           JOIN spent1 p ON p.dimension = t.dimension
           JOIN seg s ON s.dimension = t.dimension AND s.a = p.b AND s.b = t.b),
step3 AS (
  SELECT o.dimension, min(s.b) AS b FROM opt o JOIN spent2 p ON p.dimension = o.dimension
  JOIN seg s ON s.dimension = o.dimension AND s.a = p.b
  JOIN gall g ON g.dimension = o.dimension AND g.j = o.k - 3 AND g.a = s.b
  WHERE o.k >= 4 AND p.spent + s.cost + g.g <= o.budget GROUP BY o.dimension),
spent3 AS (SELECT t.dimension, t.b, p.spent + s.cost AS spent FROM step3 t
           JOIN spent2 p ON p.dimension = t.dimension
           JOIN seg s ON s.dimension = t.dimension AND s.a = p.b AND s.b = t.b),
step4 AS (
  SELECT o.dimension, min(s.b) AS b FROM opt o JOIN spent3 p ON p.dimension = o.dimension
  JOIN seg s ON s.dimension = o.dimension AND s.a = p.b
  JOIN gall g ON g.dimension = o.dimension AND g.j = o.k - 4 AND g.a = s.b
  WHERE o.k >= 5 AND p.spent + s.cost + g.g <= o.budget GROUP BY o.dimension),
cuts AS (
  SELECT dimension, 1 AS score, b FROM step1
  UNION ALL SELECT dimension, 2, b FROM step2
  UNION ALL SELECT dimension, 3, b FROM step3
  UNION ALL SELECT dimension, 4, b FROM step4
  UNION ALL SELECT dimension, k, n FROM opt),
band_limits AS (
  SELECT c.dimension, c.score, x.value AS upper_limit_units
  FROM cuts c JOIN idx x ON x.dimension = c.dimension AND x.i = c.b)
"""


def bands_sql(points: str, k: int = 5) -> str:
    """WITH-list items ending in ``band_limits`` for the given points query."""
    if not 1 <= k <= 5:
        raise ValueError("the expected-result SQL covers k from 1 to 5")
    return BANDS_SQL_TEMPLATE.format(points=points, k=k)


# Metrics of account_totals as integer units: yyyymmdd dates, counts, cents.
ACCOUNT_POINTS_SQL = """
  SELECT 'recency' AS dimension,
         CAST(year(last_date) * 10000 + month(last_date) * 100 + day(last_date) AS BIGINT) AS value
  FROM {table} WHERE last_date IS NOT NULL
  UNION ALL SELECT 'frequency', CAST(num_tickets AS BIGINT) FROM {table} WHERE num_tickets IS NOT NULL
  UNION ALL SELECT 'monetary', CAST(amount * 100 AS BIGINT) FROM {table} WHERE amount IS NOT NULL
"""

# account_totals scored against band_limits: one row per input row.
SCORED_ROWS_SQL = """
lim AS (SELECT dimension, score, CAST(upper_limit_units AS DOUBLE) AS u FROM band_limits),
base AS (
  SELECT account_id, last_date,
         CAST(year(last_date) * 10000 + month(last_date) * 100 + day(last_date) AS INTEGER) AS date_key,
         num_tickets, amount, r_score AS old_r, f_score AS old_f, m_score AS old_m,
         CAST(amount * 100 AS BIGINT) AS cents
  FROM {table}),
scored AS (
  SELECT b.account_id, b.last_date, b.date_key, b.num_tickets, b.amount,
    CASE WHEN b.date_key IS NULL THEN NULL ELSE
      (SELECT CAST(min(score) AS INTEGER) FROM lim WHERE dimension = 'recency' AND u >= b.date_key) END AS r_score,
    CASE WHEN b.num_tickets IS NULL THEN NULL ELSE
      (SELECT CAST(min(score) AS INTEGER) FROM lim WHERE dimension = 'frequency' AND u >= b.num_tickets) END AS f_score,
    CASE WHEN b.cents IS NULL THEN NULL ELSE
      (SELECT CAST(min(score) AS INTEGER) FROM lim WHERE dimension = 'monetary' AND u >= b.cents) END AS m_score,
    b.old_r, b.old_f, b.old_m
  FROM base b)
"""


def scored_account_totals_sql(table: str = "account_totals") -> str:
    """WITH-list ending in ``scored``: account_totals with its fitted scores."""
    return ("WITH " + bands_sql(ACCOUNT_POINTS_SQL.format(table=table)) + ",\n"
            + SCORED_ROWS_SQL.format(table=table))
