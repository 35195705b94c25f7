"""The Merkle manifest against trees built in plain Python."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rfmkit.llm import manifest

COLUMNS = ["doc_id", "lang", "n", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(leaves, fanout):
    """The root, and for each leaf its siblings before and after it, level by level."""
    nodes, proofs, at = list(leaves), [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        runs = [nodes[k:k + fanout] for k in range(0, len(nodes), fanout)]
        for proof, k in zip(proofs, at):
            run = runs[k // fanout]
            proof.append(("".join(run[:k % fanout]), "".join(run[k % fanout + 1:])))
        nodes, at = [digest(*run) for run in runs], [k // fanout for k in at]
    return nodes[0], proofs


@pytest.fixture
def rows(spark):
    """A table with groups of many sizes, nulls, repeated rows and column names that the operator uses itself."""

    def build(rows):
        return spark.createDataFrame([(*row, "x", 7) for row in rows], "doc_id long, lang string, n int, text string, leaf string, block int")

    return build


@pytest.mark.parametrize("fanout, block_levels", [(2, 10), (2, 1), (2, 2), (3, 1), (5, 0)])
def test_roots_and_proofs_are_those_of_the_plain_trees(rows, fanout, block_levels):
    sizes = {None: 3, "": 1, "de": 2, "en": 21, "fi": 8, "é": 5}
    table = [(k, lang, None if k % 5 == 0 else k, ["", None, "long é text"][k % 3]) for lang, n in sizes.items() for k in range(n, 0, -1)]
    table += [(3, "en", 3, "")] * 2 + [(None, "en", 1, "no id")]
    groups = defaultdict(list)
    for row in table:
        groups[row[1]].append((row[0] is not None, row[0] or 0, leaf(row)))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots, expected = {}, []
    for lang in order:
        subroots[lang], proofs = tree([x[2] for x in sorted(groups[lang])], fanout)
        expected += [(lang, *x[1:], subroots[lang], p) for x, p in zip(sorted(groups[lang]), proofs)]
    root, upper = tree([subroots[lang] for lang in order], fanout)
    expected = sorted((i, own, sub, root, p + upper[order.index(lang)]) for lang, i, own, sub, p in expected)
    found = manifest.manifest(rows(table), COLUMNS, fanout=fanout, block_levels=block_levels)
    assert sorted((r.doc_id or 0, r.leaf, r.subroot, r.root, [tuple(x) for x in r.proof]) for r in found.collect()) == expected
    assert found.filter(manifest.folded("leaf", "proof") != F.col("root")).count() == 0
    assert found.filter(manifest.folded(F.sha2("leaf", 256), "proof") == F.col("root")).count() == 0


def test_values_cannot_be_shifted_between_columns(spark):
    pairs = spark.createDataFrame([("a", "bc"), ("ab", "c"), ("1:a", None), (None, "1:a"), ("-", None), (None, "-")], "a string, b string")
    assert pairs.select(manifest.row_digest(["a", "b"])).distinct().count() == 6


def test_one_row_is_its_own_root_and_no_rows_have_none(rows):
    only = manifest.manifest(rows([(1, "en", 2, "x")]), COLUMNS, keep=["block"]).first()
    assert (only.leaf, only.subroot, only.root, only.proof, only.block) == (leaf((1, "en", 2, "x")),) * 3 + ([], 7)
    assert manifest.manifest(rows([]), COLUMNS).count() == 0
