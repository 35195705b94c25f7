"""Scoring a value against ascending, right-closed band limits."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _literal(limit) -> Column:
    if isinstance(limit, Decimal):
        return F.lit(limit)
    if isinstance(limit, int):
        return F.lit(limit).cast("long")
    return F.lit(limit)


def score_by_limits(value: Column | str, limits: Sequence, clamp: bool = False) -> Column:
    """Band number 1..n of ``value`` for ascending limits l1 < ... < ln.

    Band i is (l(i-1), l(i)]; anything at or below l1 scores 1. A value above
    ln scores NULL, or n when ``clamp`` is set (used for new data scored
    against a saved model). A NULL value scores NULL. The result is a chain of
    comparisons with literal limits, so it stays inside whole-stage codegen.
    """
    v = F.col(value) if isinstance(value, str) else value
    if not limits:
        return F.lit(None).cast("int")
    expr = F.when(v.isNull(), F.lit(None).cast("int"))
    for i, limit in enumerate(limits, start=1):
        expr = expr.when(v <= _literal(limit), F.lit(i))
    if clamp:
        expr = expr.otherwise(F.lit(len(limits)))
    return expr.cast("int")
