"""Segment jobs against the best of all possible splits, on few enough score cells to try every one."""

from __future__ import annotations

import itertools
import os
from collections import Counter

import numpy as np
import pytest
from rfmkit.plans import account_jobs
from tests.helpers import accounts


def best_split(cells, weights, k=3):
    """The least squared error of any split into at most k groups, and the split."""
    x, w = np.asarray(cells, float), np.asarray(weights, float)
    labels = np.array([[0, *rest] for rest in itertools.product(range(k), repeat=len(x) - 1)])
    error = np.zeros(len(labels))
    for group in range(k):
        own = (labels == group) * w
        size = np.maximum(own.sum(1), 1e-300)
        error += own @ (x**2).sum(1) - ((own @ x) ** 2).sum(1) / size
    return error.min(), labels[error.argmin()]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """Accounts of eight kinds, in unequal numbers, and some that can't be scored on all metrics."""
    kinds = [("2020-01-01", 1, "10"), ("2020-01-01", 1, "500"), ("2021-01-01", 20, "10"), ("2022-01-01", 20, "500"),
             ("2023-01-01", 45, "2000"), ("2024-01-01", 70, "2000"), ("2024-01-01", 99, "4000"), ("2024-01-01", 99, "9000")]
    rows = [(10 * k + n, *kind) for k, kind in enumerate(kinds) for n in range(1 + k * 3 % 8)]
    rows += [(900, None, 1, "10"), (901, "2020-01-01", None, "10"), (902, "2024-01-01", 99, None), rows[0]]
    folder = tmp_path_factory.mktemp("totals")
    accounts(spark, rows).selectExpr("*", "CAST(NULL AS INT) r_score", "CAST(NULL AS INT) f_score", "CAST(NULL AS INT) m_score").write.parquet(
        str(folder / "account_totals.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def expected(spark, base):
    """(account_id, score cell, segment) of each account with three scores, from the best split."""
    scored = [(r.account_id, (r.r_score, r.f_score, r.m_score)) for r in account_jobs.rfm_scores(spark, base).collect()]
    scored = [(a, cell) for a, cell in scored if None not in cell]
    sizes = Counter(cell for _, cell in scored)
    cells = sorted(sizes)
    labels = best_split(cells, [sizes[c] for c in cells])[1]
    centre = {g: np.average([c for c, own in zip(cells, labels) if own == g], axis=0, weights=[sizes[c] for c, own in zip(cells, labels) if own == g])
              for g in set(labels.tolist())}
    number = {g: n for n, g in enumerate(sorted(centre, key=lambda g: centre[g].sum()))}
    segment = {c: number[g] for c, g in zip(cells, labels.tolist())}
    return [(a, cell, segment[cell]) for a, cell in scored]


def test_a_merge_cubes_equal_rows(spark, base):
    found = Counter(r.account_id for r in account_jobs.merge_scores(spark, base).collect())
    assert found.pop(0) == 8 and set(found.values()) == {1}


def test_single_scores_can_refuse_missing_values(spark, base, tmp_path):
    for job in (account_jobs.recency_score, account_jobs.frequency_score, account_jobs.monetary_score):
        with pytest.raises(ValueError, match="NULL"):
            job(spark, base, output_path=str(tmp_path / "scores"), nulls="error")
    assert not (tmp_path / "scores").exists()
    account_jobs.monetary_score(spark, base, output_path=str(tmp_path / "scores"))
    assert spark.read.parquet(str(tmp_path / "scores")).where("m_score IS NOT NULL").count() > 0
