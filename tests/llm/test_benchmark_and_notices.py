"""Benchmark passages against a brute-force version, and notices whose words are out of order."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from rfmkit.llm import decontamination, licenses, substring_dedup
from rfmkit.llm.common import Words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 1500])
def test_contamination_equals_brute_force(spark, documents, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(8)
    word = lambda: rng.choice(["Ab", "b", "é", "ab", "c1", "日本"]) + str(rng.randrange(12))
    items = [(f"i{k}", " ".join(word() for _ in range(rng.choice([0, 1, 3, 9, 10, 11, 40])))) for k in range(60)]
    items += [("i3", items[3][1]), ("twin", items[5][1]), (None, "no id here"), ("null", None), ("long", " ".join(word() for _ in range(300)))]
    rows = []
    for doc_id in range(80):
        words = [word() for _ in range(rng.randrange(50))]
        for _ in range(rng.randrange(3)):
            passage = rng.choice(items)[1]
            at = rng.randrange(len(words) + 1)
            words[at:at] = (passage or "").split()[rng.randrange(3):]
        rows.append((doc_id, rng.choice([" ", ", ", "\n"]).join(words)))
    rows += [(100, None), (101, ""), (102, "No ID, here!"), (103, "no idhere"), (104, rows[1][1])]

    windows = set()
    for item_id, text in items:
        words = words_of(text)
        size = min(10, len(words))
        windows |= {(item_id, tuple(words[k:k + size])) for k in range(len(words) - size + 1) if size}
    expected = {}
    for doc_id, text in rows:
        words, hit, ids = words_of(text), set(), set()
        for item_id, window in windows:
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit |= {*range(k, k + len(window))}
                    ids |= {item_id} - {None}
        expected[doc_id] = (len(words), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    docs = documents(rows).drop("starts")
    assert {r.doc_id: tuple(r)[1:] for r in decontamination.contamination(docs, benchmark).collect()} == expected
    assert {r.doc_id for r in decontamination.without_benchmark(docs, benchmark).collect()} == {i for i, e in expected.items() if not e[-1]}


def test_notices_need_their_words_in_order(documents):
    notices = {label: texts[0].replace("=", "") for label, texts in licenses.NOTICES.items()}
    rows, labels = [], {}
    for label, text in notices.items():
        words = text.split()
        thirds = [words[k:k + 3] for k in range(0, len(words), 3)][::-1]
        missing = [w for k, w in enumerate(words) if k != 1]
        for kind, made in (("whole", words), ("missing", missing), ("reversed", words[::-1]), ("regrouped", sum(thirds, [])), ("again", words + words)):
            labels[len(rows)] = (label, kind)
            rows.append((len(rows), " ".join(made)))
    for r in licenses.scan(documents(rows)).collect():
        label, kind = labels[r.doc_id]
        found = set(r.labels.split(","))
        if kind in ("whole", "again"):
            assert label in found and r.score == 1, (label, kind)
        elif kind == "missing" and len(notices[label].split()) > 15:
            assert label in found, (label, kind)
        elif kind in ("reversed", "regrouped"):
            assert label not in found, (label, kind, r.labels, r.score)


def test_window_lengths_double():
    assert substring_dedup.levels(35) == [5, 9, 18, 35]
    assert all(b <= 2 * a for n in range(2, 300) for a, b in zip(substring_dedup.levels(n), substring_dedup.levels(n)[1:]))


def test_words_are_hashed_in_little_memory():
    text = b"considerable " * 160_000
    tracemalloc.start()
    words = Words(pa.array([text]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(words.hashes) == 160_000 and len(set(words.hashes.tolist())) == 1
    assert peak < 20 * len(text)


def test_documents_without_benchmark_passages_travel_once(documents, spark):
    docs = documents([(1, "a clean text"), (2, "the leaked item, here"), (None, None)])
    benchmark = spark.createDataFrame([("i", "Leaked item")], "item_id string, text string")
    assert "text" not in decontamination.scan(docs, benchmark, whole_rows=True).schema["doc_id"].dataType.names
    clean = decontamination.without_benchmark(docs, benchmark)
    assert clean.schema == docs.schema
    assert {tuple(row) for row in clean.collect()} == {(1, "a clean text", "x", 1, None), (None, None, "x", 1, None)}
