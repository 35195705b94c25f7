"""Periodic runs against a search at every distance."""

from __future__ import annotations

import hashlib
import random

import pytest

from rfmkit.llm import periodic_runs


def all_runs(words, shortest=12):
    """(start, length, period) of every run, found by comparing the words at every distance."""
    found, taken = [], set()
    for period in range(1, len(words) // 2 + 1):
        start = None
        for k in range(len(words) - period + 1):
            if k + period < len(words) and words[k] == words[k + period]:
                start = k if start is None else start
            elif start is not None:
                length = k + period - start
                if length >= max(shortest, 2 * period) and (start, length) not in taken:
                    taken.add((start, length))
                    found.append((start, length, period))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic_texts():
    rng = random.Random(11)
    texts = [None, "", " \n\t", "a", "a " * 11, "a " * 12, "a\tb\n" * 6, "é ü " * 40, "x" * 5000]
    for k in range(60):
        words = []
        for _ in range(rng.randrange(1, 6)):
            block = [f"w{rng.randrange(2 if k % 2 else 40)}" for _ in range(rng.randrange(1, 70))]
            words += (block * 5)[:int(len(block) * rng.uniform(1, 4))]
        texts.append(" ".join(words))
    almost = ["a b " * 20 + "a"] * 2  # each half has a shorter period than the whole
    short, long = "a", "a b"
    while len(long) < 800:
        short, long = long, f"{long} {short}"
    return [*texts, " ".join(almost), " ".join([*almost, "c", *almost]), long]


@pytest.mark.parametrize("batch", [2_000_000, 100])
def test_runs_are_those_of_a_search_at_every_distance(documents, monkeypatch, batch):
    monkeypatch.setattr(periodic_runs, "TEXT_AT_A_TIME", batch)
    rows = [*enumerate(periodic_texts())]
    rows += [rows[9], (None, "b " * 20)]
    found = periodic_runs.periodic_runs(documents(rows)).collect()
    expected = []
    for doc_id, text in rows:
        words = (text or "").split()
        runs = all_runs(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        expected.append((doc_id, runs, " ".join(w for k, w in enumerate(words) if k not in dropped)))
    order = lambda row: (row[0] is None, row[0] or 0)
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found), key=order) == sorted(expected, key=order)


def test_the_report_names_the_longest_run(documents):
    text = "a b c d e f " * 2 + "x " + "q " * 12
    found = {r.doc_id: r for r in periodic_runs.run_report(documents([(1, text), (2, None), (3, "one two")])).collect()}
    digest = lambda value: hashlib.sha256(value.encode()).hexdigest()
    assert tuple(found[1]) == (1, 2, 0, 12, 6, 2000, digest("0,12,6\n13,12,1\n"), digest("a b c d e f x q"))
    assert tuple(found[2]) == (2, 0, None, None, None, None, digest(""), digest(""))
    assert tuple(found[3]) == (3, 0, None, None, None, None, digest(""), digest("one two"))


def test_an_empty_table_gives_an_empty_table(documents):
    assert periodic_runs.run_report(documents([])).count() == 0


def test_a_text_of_a_million_words_in_one_run(documents):
    found = periodic_runs.periodic_runs(documents([(1, "ab " * 1_000_000)])).first()
    assert (found.runs, found.collapsed) == ([(0, 1_000_000, 1)], "ab")
