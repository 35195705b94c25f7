"""Repeated passages and near copies against brute-force versions."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
import xxhash

from rfmkit.llm import simhash, substring_dedup, suffix_dedup


def texts_with_repeats():
    """Random words with shared passages, a periodic text, copies and odd texts."""
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(300)}"
    shared = [[word() for _ in range(n)] for n in (8, 14, 25, 40)]
    rows = []
    for doc_id in range(40):
        words = [word() for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(shared)
        rows.append((doc_id, " ".join(words)))
    return [*rows, (50, "a " * 70), (51, "a b " * 30), (52, None), (53, ""), (54, " \t\n"), (55, "a"), (56, rows[3][1]), (57, rows[3][1]), (58, "é ü\n" * 20)]


def windows_of(rows, length):
    """Each run of ``length`` words with the places where it starts, in order."""
    found = defaultdict(list)
    for doc_id, text in sorted(rows):
        words = (text or "").encode().split()
        for k in range(len(words) - length + 1):
            found[tuple(words[k:k + length])].append((doc_id, k))
    return found


@pytest.mark.parametrize("frequent", [100_000, 2])
def test_repeated_windows_are_removed(documents, frequent):
    rows, length = texts_with_repeats(), 10
    covered = defaultdict(set)
    for places in windows_of([(i, t or "") for i, t in rows], length).values():
        for doc_id, k in places if len(places) > 1 else ():
            covered[doc_id] |= {*range(k, k + length)}
    expected = {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        kept = b" ".join(w for k, w in enumerate(words) if k not in covered[doc_id])
        expected[doc_id] = (len(words), len(covered[doc_id]), hashlib.sha256(kept).hexdigest())
    found = substring_dedup.without_repeats(documents(rows), length, frequent).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, hashlib.sha256(r.text.encode()).hexdigest()) for r in found} == expected
    assert len(found) == len(rows)


def test_repeated_rows_lose_all_their_windows(documents):
    text = " ".join(map(str, range(50)))
    found = substring_dedup.without_repeats(documents([(1, text), (1, text), (None, None), (None, "b")]), 35).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed, r.text) for r in found) == [
        (0, 0, 0, ""), (0, 1, 0, "b"), (1, 50, 50, ""), (1, 50, 50, "")]


@pytest.mark.parametrize("frequent", [100_000, 2])
def test_all_but_the_first_occurrence_of_a_passage_are_repeats(documents, frequent):
    rows, length = texts_with_repeats(), 12
    kept, repeated = defaultdict(set), defaultdict(set)
    for places in windows_of([(i, t or "") for i, t in rows], length).values():
        for n, (doc_id, k) in enumerate(places if len(places) > 1 else ()):
            (repeated if n else kept)[doc_id] |= {*range(k, k + length)}
    found = {r.doc_id: r for r in suffix_dedup.passages(documents(rows), length, 4, frequent).collect()}
    words = lambda spans: {k for span in spans for k in range(span.start, span.end)}
    assert {i: words(r.repeated) for i, r in found.items() if r.repeated} == repeated
    assert {i: words(r.kept) for i, r in found.items() if r.kept} == kept


@pytest.mark.parametrize("frequent", [100_000, 2])
@pytest.mark.parametrize("order", [[0, 0, 1, 2], [0, 1, 0, 2, 1]])
@pytest.mark.parametrize("partitions", [1, 5])
def test_repeated_rows_count_as_one_document(documents, order, partitions, frequent):
    passage = " ".join(f"p{k}" for k in range(60))
    rows = [(1, f"one {passage}"), (2, f"two {passage} tail"), (3, " ".join(f"q{k}" for k in range(70)))]
    docs = documents([rows[k] for k in [*order, 2]]).coalesce(1).repartition(partitions)
    found = suffix_dedup.passages(docs, frequent=frequent).collect()
    assert sorted((r.doc_id, [tuple(x) for x in r.kept], [tuple(x) for x in r.repeated]) for r in found) == [(1, [(1, 61)], []), (2, [], [(1, 61)])]
    cut = [rows[0], (2, "two tail"), rows[2]]
    assert sorted((r.doc_id, r.text) for r in suffix_dedup.without_passages(docs).collect()) == sorted(cut[k] for k in [*order, 2])


def test_shared_passages_stay_once_and_white_space_is_kept(documents):
    passage = " ".join(f"p{k}" for k in range(60))
    rows = [(1, f"one\n\n{passage}\n end"), (2, f"two\t{passage}  tail"), (3, None), (4, "short"), (None, "x")]
    docs = documents(rows)
    found = suffix_dedup.without_passages(docs)
    assert found.columns == docs.columns
    assert {r.doc_id: r.text for r in found.collect()} == {1: rows[0][1], 2: "two\ttail", 3: None, 4: "short", None: "x"}


def test_fingerprints_and_their_groups(documents):
    rng = random.Random(3)
    base = [f"Word{rng.randrange(90)}" for _ in range(300)]
    rows = [(k, " ".join([*base[:k], "new", *base[k:]] if k % 3 else [*base[k:], *base[:k]])) for k in range(60)]
    rows += [(k, " ".join(f"v{rng.randrange(500)}" for _ in range(k % 7))) for k in range(100, 160)] + [(200, None), (201, "\n"), (202, rows[1][1])]
    fingerprint = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
        fingerprint[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in fingerprint}
    for a in fingerprint:
        for b in fingerprint:
            if (fingerprint[a] ^ fingerprint[b]).bit_count() <= 4 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = simhash.near_copies(documents(rows)).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == {i: (fingerprint[i], group[i]) for i in group}
    assert len(found) == len(rows)
    assert {r.doc_id for r in simhash.without_near_copies(documents(rows + rows)).collect()} == {*group.values()}


@pytest.mark.parametrize("operator", [
    substring_dedup.without_repeats, suffix_dedup.passages, suffix_dedup.without_passages, simhash.near_copies, simhash.without_near_copies])
def test_an_empty_table_gives_an_empty_table(documents, operator):
    assert operator(documents([])).count() == 0
