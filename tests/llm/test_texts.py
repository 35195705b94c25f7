"""Operators that judge, count, label or pack single texts, against plain Python versions."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from rfmkit.llm import decontamination, languages, licenses, packing, quality, threads, token_counts
from rfmkit.llm.common import tokenizer_dir

ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD_TEXTS = [None, "", " \n\t ", "a", "Don't  stop, 123 times!\n\nNow.", "Ünïcode ½ ΑΣ 漢字かな 🙂🙂", "x" * 5000, "<|endoftext|> end", "the cat " * 3000]
GOOD = "\n".join(f"Item{k} of day{k} was sold{k} by clerk{k}, near door{k}." for k in range(12))


def lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def test_packed_pieces_hold_all_tokens_without_gaps(documents):
    rows = [*enumerate(ODD_TEXTS), (None, "no id")]
    path = os.path.join(tokenizer_dir(), "byte_bpe_50k.json")
    tokenizer, expected = Tokenizer.from_file(path), Counter()
    for doc_id, text in rows + rows[3:5]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        cuts = sorted({0, *range(len(ids), 0, -2048)})
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            expected[doc_id, k, a, b - a, zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids[a:b]))] += 1
    found = packing.pack_texts(documents(rows + rows[3:5]), path).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == expected
    assert_gapless(found, 2048)
    assert packing.pack_texts(documents([]), path).count() == 0


def assert_gapless(found, capacity):
    ends = Counter()
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= capacity
    return len(ends)


def test_packing_wastes_next_to_nothing(spark):
    rng = random.Random(1)
    lengths = [min(100, max(1, int(rng.lognormvariate(3, 0.8)))) for _ in range(3000)]
    pieces = spark.createDataFrame([(k, n) for k, n in enumerate(lengths)], "id long, length long")
    assert assert_gapless(packing.pack(pieces, 100).collect(), 100) <= -(-sum(lengths) // 100) + 1


def test_prefix_tables_count_as_the_tokenizer_does(documents):
    path = os.path.join(tokenizer_dir(), "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    found = token_counts.token_counts(documents([*enumerate(ODD_TEXTS)]), path, 2048).collect()
    count = lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in found} == {
        k: (len((t or "").encode()), count(t), count(t) > 2048) for k, t in enumerate(ODD_TEXTS)}
    assert token_counts.token_counts(documents([]), path, 2048).count() == 0


def texts_of_odd_characters(count):
    """Random texts made up for the test, of control characters, odd white space, accents and common endings."""
    rng = random.Random(9)
    pool = [*map(chr, range(256)), *"the cat's  \u3000½Σ漢\u0301\u200b🙂", "ing", "'ll", "\x1b[0m", "<|endoftext|>"]
    return [*(f"a{chr(k)}b {chr(k)} c" for k in range(32)), *("".join(rng.choices(pool, k=rng.randrange(1, 30))) for _ in range(count))]


def test_control_characters_count_and_pack_as_the_tokenizer_has_them(documents):
    rows = [*enumerate(texts_of_odd_characters(3000))]
    path = os.path.join(tokenizer_dir(), "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    found = token_counts.token_counts(documents(rows), path, 2048).collect()
    assert {r.doc_id: r.n_tokens for r in found} == {k: len(tokenizer.encode(t, add_special_tokens=False).ids) for k, t in rows}
    path = os.path.join(tokenizer_dir(), "byte_bpe_50k.json")
    tokenizer, encode = Tokenizer.from_file(path), packing.encoding(path)
    assert all(encode(t) == tokenizer.encode(t, add_special_tokens=False).ids for _, t in rows)


def test_two_million_spaces_are_packed(documents):
    path = os.path.join(tokenizer_dir(), "byte_bpe_50k.json")
    found = packing.pack_texts(documents([(1, "a" + " " * 2_000_000), (2, "b")]), path).collect()
    ids = Tokenizer.from_file(path).encode("a" + " " * 2_000_000, add_special_tokens=False).ids
    assert sum(r.length for r in found if r.doc_id == 1) == len(ids) + 1
    assert_gapless(found, 2048)


def test_a_text_cut_to_its_budget_fits(documents):
    path = os.path.join(tokenizer_dir(), "word_bpe_49k.json")
    text = "several unremarkable words, tokenised incrementally " * 3
    fits = token_counts.token_counts(documents([(1, text)]), path, 9).first().fits_chars
    count = lambda n: len(Tokenizer.from_file(path).encode(text[:n], add_special_tokens=False).ids)
    assert [n for n in range(len(text) + 1) if count(n) <= 9][-1] == fits


def test_benchmark_passages_are_found_word_by_word(documents, spark):
    words = [f"b{k}" for k in range(30)]
    items = [("long", " ".join(words)), ("short", "Tiny, item!"), ("null", None), (None, "no id here"), ("none", "..."), ("long", " ".join(words))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    rows = [(1, "start " + "-".join(words[3:15]).upper() + " end"), (2, " ".join(words[:9])), (3, "a tiny item, tiny item"),
            (4, None), (5, "no id here"), (6, ""), (6, "")]
    found = decontamination.contamination(documents(rows), benchmark).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.n_items, r.contaminated) for r in found) == [
        (1, 14, 12, 1, True), (2, 9, 0, 0, False), (3, 5, 4, 1, True), (4, 0, 0, 0, False), (5, 3, 3, 0, True), (6, 0, 0, 0, False), (6, 0, 0, 0, False)]
    clean = decontamination.without_benchmark(documents(rows), benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == [2, 4, 6, 6]
    assert decontamination.without_benchmark(documents(rows), benchmark.limit(0)).count() == len(rows)


def test_quality_figures(documents):
    rng = random.Random(2)
    texts = [*ODD_TEXTS, "a b c a b c", "one # two\n\none # two\n one", *(" ".join(rng.choice("abcdé") for _ in range(80)) for _ in range(10)),
             GOOD]
    expected = {}
    for doc_id, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected[doc_id] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len({*lines}), len(again),
                            len(words) < 50 or 100 * len(again) > 50 * len(words))
    found = quality.judged(documents([*enumerate(texts)])).collect()
    assert {r.row.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found} == expected
    assert {r.row.doc_id for r in found if r.kept} == {len(texts) - 1}


def test_bad_lines_go_and_documents_of_bad_lines_go(documents):
    docs = documents([(1, "Home | About | Contact\n" + GOOD + "\nPrivacy policy"), (2, "\n".join(f"menu entry {k}" for k in range(40))), (3, None)])
    found = quality.clean_documents(docs)
    assert found.columns == docs.columns
    assert [(r.doc_id, r.text) for r in found.collect()] == [(1, GOOD)]
    assert quality.clean_documents(documents([])).count() == 0


def test_a_paragraph_may_mention_what_boilerplate_says(documents):
    article = GOOD.replace("\n", " ") + " The new privacy policy says so; click here is all that the old one said."
    footer = "Privacy policy, terms of use, cookie policy. " * 4
    found = quality.clean_documents(documents([(1, article), (2, f"{article}\n{footer}\nWe use cookies to make this site work.")]))
    assert {r.doc_id: r.text for r in found.collect()} == {1: article, 2: article}


def test_licence_phrases_and_notices(documents):
    notice = "Permission is hereby granted, free of charge, to any lucky person obtaining a copy of this software and associated documentation files"
    texts = [None, "", "cc", "CC-BY and cc by", "all rights. Reserved! GNU General Public License", notice, "rights reserved all", "cc cc by by"]
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    expected = {}
    for doc_id, text in enumerate(texts):
        words = ALPHANUMERIC.findall(lowered(text))
        places = [(k, label) for phrase, label in phrases.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
        starts = sorted(k for k, _ in places)
        expected[doc_id] = (len(words), len(places), *((starts[0], starts[-1]) if starts else (None, None)), ",".join(sorted({x for _, x in places})))
    found = licenses.scan(documents([*enumerate(texts)])).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found} == expected
    assert {r.doc_id: r.labels for r in found if r.labels != r.base_labels} == {5: "mit"}
    assert all(0 <= r.score <= 1 for r in found)
    assert licenses.scan(documents([(7, "cc by"), (7, "cc by")])).count() == 2


def test_similar_licences_are_told_apart(documents):
    free = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License"
    work = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    texts = {
        free.format("library", "Lesser "): "gpl,lgpl", free.format("program", ""): "gpl,gpl-notice", free.format("program", "Affero "): "agpl,gpl",
        work.format("-ShareAlike"): "cc-by-sa", work.format(""): "cc-by-notice", work.format("-NonCommercial-NoDerivatives"): "cc-by-nc-nd",
        "creative commons attribution " * 4: "", "nothing of the kind": "",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.\nIf a copy of the MPL was not distributed": "mpl-2.0",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.": "bsd"}
    found = licenses.scan(documents([*enumerate(texts)])).collect()
    assert {r.doc_id: r.labels for r in found} == {k: labels for k, labels in enumerate(texts.values())}
    assert {r.doc_id for r in found if r.score == 0} == {k for k, labels in enumerate(texts.values()) if not labels}


def test_good_texts_in_other_scripts_and_source_code_are_kept(documents):
    # Short sentences and functions made up for the test, each different so that none repeats.
    hindi = "\n".join(f"यह वाक्य{k} अच्छा{k} है{k}।" for k in range(20))
    arabic = "\n".join(f"هل هذا{k} صحيح{k} الآن{k}؟" for k in range(20))
    code = "\n".join(f"def area{k}(width{k}):\n    scaled{k} = width{k} * {k}\n    return scaled{k} + {k}\n" for k in range(20))
    menu = "\n".join(["Startseite | Suche | Kontakt", "Accueil > Rechercher", "Inicio Buscar Ayuda"] + [f"Angebot{k} heute{k}" for k in range(60)])
    found = {r.row.doc_id: r for r in quality.judged(documents([(1, hindi), (2, arabic), (3, code), (4, menu)])).collect()}
    assert [found[k].kept for k in (1, 2, 3, 4)] == [True, True, True, False]
    assert [found[k].clean_text for k in (1, 2, 3)] == [hindi, arabic, code]
    assert not any(word in found[4].clean_text for word in ("Startseite", "Accueil", "Inicio"))


def test_language_of_held_out_texts(spark, documents):
    rng = random.Random(4)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "en", "der", "ung"], "cc": ["ção", "os", "que", "inh"]}
    word = lambda lang: "".join(rng.choices(syllables[lang], k=rng.randrange(2, 5)))
    text = lambda lang: " ".join(word(lang) for _ in range(30))
    labelled = spark.createDataFrame([(text(lang), lang) for lang in syllables for _ in range(30)] + [(None, "aa"), ("x y", None)], "text string, lang string")
    truth = {k: lang for k, lang in enumerate([*syllables] * 20)}
    found = languages.identify(documents([*((k, text(lang)) for k, lang in truth.items()), (90, None), (91, "12 _ !")]), languages.learn(labelled)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == truth | {90: "und", 91: "und"}
    assert all(0 <= r.score <= 1 for r in found)
    nothing = languages.identify(documents([(1, "words")]), languages.learn(labelled.limit(0))).first()
    assert nothing.lang_pred == "und"


def test_one_short_text_each_is_enough_for_any_number_of_languages(spark, documents):
    texts = {f"l{k}": f"hello{chr(97 + k // 26)}{chr(97 + k % 26)} there" for k in range(300)}
    learned = languages.learn(spark.createDataFrame([(text, lang) for lang, text in texts.items()], "text string, lang string"))
    found = languages.identify(documents([(int(lang[1:]), text) for lang, text in texts.items()]), learned).collect()
    assert {f"l{r.doc_id}": r.lang_pred for r in found} == {lang: lang for lang in texts}


def test_unknown_words_can_be_forgotten():
    scores = languages.Scores([("aa", "one", 2), ("bb", "two", 2)])
    before = scores.predict(["one two ones", "twos"])
    scores.forget()
    assert len(scores) == 2 == len(scores.first)
    assert scores.predict(["one two ones", "twos"]) == before and before[1][0] == "bb"


def test_rare_languages_are_learned_and_copies_count_once(spark):
    rows = [(f"often often text{k}", "aa") for k in range(2000)] + [("copy copy", "aa")] * 2000 + [("rare rare", "zz")]
    learned = {(lang, word): count for lang, word, count in languages.learn(spark.createDataFrame(rows, "text string, lang string"), 100)}
    assert learned["zz", "rare"] == 2
    assert 0 < learned["aa", "often"] < 400
    assert learned.get(("aa", "copy"), 2) == 2


def test_replies_are_linked_by_what_they_quote(spark):
    # Messages made up for the test.
    own = [f"message number {k}" for k in range(40)]
    rows = [(1, own[0]), *((k + 1, f"> > older\n> {own[k - 1].upper()}  \n{own[k]}") for k in range(1, 40)),
            (100, "> unknown words\nalone"), (101, None), (102, "> message\n>  number 5\nsecond answer"), (102, "> message\n>  number 5\nsecond answer"), (None, "x")]
    messages = spark.createDataFrame([(i, t, 0) for i, t in rows], "message_id long, text string, depth int")
    found = {r.message_id: (r.reply_to, r.conversation_id, r.depth, r.text) for r in threads.conversations(messages).collect()}
    assert found == {k + 1: (k or None, 1, k, own[k]) for k in range(40)} | {
        100: (None, 100, 0, "alone"), 101: (None, 101, 0, ""), 102: (6, 1, 6, "second answer")}
    assert threads.conversations(messages.limit(0)).count() == 0


def test_replies_to_parts_and_to_equal_messages(spark):
    # Messages made up for the test.
    rows = [(1, "Shall we meet? Bring the map.\n\nThe shop opens at nine."), (2, "Who has the key?"), (3, "> Shall we meet? Bring the map.\nok"),
            (4, "> Who has the key?\nok"), (5, "> > Who has the key?\n> ok\nfine then"), (6, "> The shop\n> opens at nine.\ntoo late"),
            (7, "> bring the map.\nwhich one"), (8, "> Who has the key?\nme\n\n> The shop opens at nine.\ngood"),
            (9, "> > Who has the key?\n> a lost message\nwhat now")]
    found = threads.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r.message_id: (r.reply_to, r.quoted) for r in found} == {
        1: (None, []), 2: (None, []), 3: (1, [1]), 4: (2, [2]), 5: (4, [2, 4]), 6: (1, [1]), 7: (1, [1]), 8: (1, [1, 2]), 9: (2, [2])}


@pytest.fixture
def stages():
    import corpus_pipeline

    return corpus_pipeline


def test_pipeline_packs_what_its_stages_keep(spark, stages, sf_small):
    found = stages.run(spark, sf_small).collect()
    assert_gapless(found, packing.CAPACITY)
    assert 0 < len({r.doc_id for r in found}) <= spark.read.parquet(os.path.join(sf_small, "documents.parquet")).count()
