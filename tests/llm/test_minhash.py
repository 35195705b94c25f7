"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from rfmkit.llm import minhash


def similar_texts():
    """Families of edited texts, some just above and some just below the similarity, with copies and odd texts."""
    rng = random.Random(7)
    texts = [None, "", " \n", "one", "ONE", "one two three", "one  Two\tthree", "é É", "é é"]
    for k in range(30):
        base = [f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(5, 150))]
        for _ in range(rng.randrange(1, 40 if k < 3 else 6)):
            words = list(base)
            for _ in range(rng.randrange(1 + len(words) // 20)):
                words[rng.randrange(len(words))] = "new"
            texts.append((" " if rng.random() < 0.5 else "\n").join(words))
    return [*texts, *texts[9:12]]


def expected_groups(rows, similarity=80):
    sets = {}
    for doc_id, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[doc_id] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    for a, b in combinations(sorted(sets), 2):
        if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) > 0:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("limits", [None, (5, 300)])
def test_groups_are_those_of_a_comparison_of_all_pairs(documents, monkeypatch, limits):
    if limits:  # larger groups are compared in parts
        monkeypatch.setattr(minhash, "LARGEST_GROUP", limits[0])
        monkeypatch.setattr(minhash, "LARGEST_FAMILY", limits[1])
    rows = [*enumerate(similar_texts())]
    found = minhash.near_copies(documents(rows + rows[:20])).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected_groups(rows)
    assert len(found) == len(rows) + 20


def test_rows_without_an_id(documents):
    text = "a b c d e f"
    found = minhash.near_copies(documents([(None, text), (5, text), (None, "x"), (None, None)])).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in found) == [(0, 0, 0), (0, 1, 0), (0, 3, 5), (5, 3, 5)]
    assert minhash.near_copies(documents([])).count() == 0


def test_close_signatures_always_share_a_key(spark):
    rng = np.random.default_rng(1)
    rows = []
    for k in range(300):
        one = rng.integers(0, 2**16, 32).astype("<u2")
        other = one.copy()
        other[rng.permutation(32)[:15]] += 1
        rows.append((k, one.tobytes(), other.tobytes()))
    keys = minhash.chunk_keys(32, 8, 15)
    table = spark.createDataFrame(rows, "k int, a binary, b binary")
    sides = [table.withColumnRenamed(side, "signature").select("k", *(x.alias(f"key{n}") for n, x in enumerate(keys))).collect() for side in "ab"]
    assert all(set(a[1:]) & set(b[1:]) for a, b in zip(*(sorted(side) for side in sides)))


def test_more_documents_than_a_tile_holds():
    first = minhash.linked(1000, lambda i, j: np.abs(
        np.arange(i, min(i + minhash.TILE, 1000))[:, None] - np.arange(j, min(j + minhash.TILE, 1000))) == 3)
    assert (first == np.arange(1000) % 3).all()
