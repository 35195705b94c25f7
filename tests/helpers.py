"""Brute-force answers and frame builders for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import types as T

ACCOUNT_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("last_date", T.DateType()),
    T.StructField("num_tickets", T.LongType()),
    T.StructField("amount", T.DecimalType(18, 2)),
])


def accounts(spark, rows):
    """A summary frame from (account_id, 'YYYY-MM-DD' | None, count, 'amount' | None)."""
    out = []
    for a, d, n, m in rows:
        out.append((a, dt.date.fromisoformat(d) if d else None, n,
                    Decimal(m) if m is not None else None))
    return spark.createDataFrame(out, ACCOUNT_SCHEMA)


def sse(values, weights):
    """Exact squared error of one band, as a Fraction."""
    w = sum(weights)
    s = sum(Fraction(v) * c for v, c in zip(values, weights))
    ss = sum(Fraction(v) * v * c for v, c in zip(values, weights))
    return ss - s * s / w


def brute_bands(points, k):
    """Exact optimum and smallest limits by exhaustive DP in rationals.

    ``points`` is a list of values (one per row). Returns (cost, limits).
    """
    vals = sorted(set(points))
    weights = [points.count(v) for v in vals]
    n = len(vals)
    k = min(k, n)
    cost = {}
    for a in range(n):
        for b in range(a, n):
            cost[a, b] = sse(vals[a:b + 1], weights[a:b + 1])
    # best[j][i]: least cost of values i..n-1 in j bands
    inf = None
    best = [[inf] * (n + 1) for _ in range(k + 1)]
    best[0][n] = Fraction(0)
    for j in range(1, k + 1):
        for i in range(n - 1, -1, -1):
            cands = [cost[i, b] + best[j - 1][b + 1] for b in range(i, n)
                     if best[j - 1][b + 1] is not None]
            best[j][i] = min(cands) if cands else None
    total = best[k][0]
    limits, i = [], 0
    spent = Fraction(0)
    for j in range(k, 0, -1):
        for b in range(i, n):
            rest = best[j - 1][b + 1]
            if rest is not None and spent + cost[i, b] + rest == total:
                limits.append(vals[b])
                spent += cost[i, b]
                i = b + 1
                break
    return total, limits
