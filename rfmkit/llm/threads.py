"""Rebuild conversations from messages that quote what they answer.

Lines that begin with ``>`` are quoted, each further ``>`` one level deeper. Quoted words
are looked up among the own words of all messages: all words of a level, each run of its
lines, each paragraph and each sentence, by a hash, so that wrapping, spacing and case don't
matter. What was quoted beside them tells equal words of different messages apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmkit.llm.common import kind_of, saved, slices

#: The quote marks at the start of a line, with the spaces between and after them.
MARKS = re.compile(r"[ \t]*((?:>[ \t]?)+)")
LINE_END = re.compile(r"\r?\n")
#: Sentence ends that no space needs to follow.
WIDE_END = re.compile(r"([。！？])")
SENTENCE_END = (".", "!", "?", "…", "。", "！", "？")


def digest(words: list[str], *more: bytes) -> bytes:
    return blake2b(b"\0".join([" ".join(words).encode(errors="replace"), *more]), digest_size=16).digest()


def passages(text: str) -> tuple[str, list[tuple[int, int, int, int, bytes]]]:
    """The own lines of a message, and all its passages.

    A passage is (level, first word, end, rank, key), with words counted within the level. Each has
    a key of rank 2 or 3 from its words, and one of rank 0 or 1 from them and the run of the next level beside
    it, if there is one. The even ranks are for all words of a level, the others for parts.
    """
    own, words, runs, blank = [], {}, [], True
    for line in LINE_END.split(text):
        marks = MARKS.match(line)
        level = marks[1].count(">") if marks else 0
        line = line[marks.end():] if marks else line
        if not level:
            own.append(line)
        found = WIDE_END.sub(r"\1 ", line.lower()).split()
        if not found:
            blank = True
            continue
        known = words.setdefault(level, [])
        if not runs or runs[-1][0] != level:
            runs.append((level, []))
            blank = True
        if blank:
            runs[-1][1].append(len(known))
        known += found
        blank = False

    ends, after = [0] * len(runs), {level: len(known) for level, known in words.items()}
    for i in range(len(runs) - 1, -1, -1):
        ends[i], after[runs[i][0]] = after[runs[i][0]], runs[i][1][0]

    def beside(i: int) -> tuple[bytes, ...]:
        for step in (-1, 1):
            j = i + step
            while 0 <= j < len(runs) and runs[j][0] > runs[i][0]:
                if runs[j][0] == runs[i][0] + 1:
                    return (digest(words[runs[j][0]][runs[j][1][0]:ends[j]]),)
                j += step
        return ()

    keys, seen = [], set()
    for i, (level, paragraphs) in enumerate(runs):
        known, start, end, context = words[level], paragraphs[0], ends[i], beside(i)
        sentences = [start, *(k + 1 for k in range(start, end - 1) if known[k].rstrip("\"'”’»)]").endswith(SENTENCE_END))]
        parts = {(start, end), *zip(paragraphs, [*paragraphs[1:], end])}
        cuts = sorted({*sentences, *paragraphs})
        parts.update(zip(cuts, [*cuts[1:], end]))
        units = [(a, b, 1) for a, b in parts]
        if level not in seen:
            seen.add(level)
            units.append((0, len(known), 0))
        for a, b, part in units:
            kind = b"part" if part else b"all"
            keys.append((level, a, b, 2 + part, digest(known[a:b], kind)))
            if context:
                keys.append((level, a, b, part, digest(known[a:b], kind, *context)))
    return "\n".join(own).strip(" \t\n"), keys


def parsed(messages: DataFrame) -> DataFrame:
    """message_id, own text and passages of each message."""
    passage = pa.struct([("level", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("rank", pa.int32()), ("key", pa.binary())])
    names = [field.name for field in passage]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", 1_000_000):
                found = [passages(text or "") for text in rows.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("message_id"), pa.array([text for text, _ in found], pa.string()),
                     pa.array([[dict(zip(names, key, strict=True)) for key in keys] for _, keys in found], pa.list_(passage))],
                    names=["message_id", "text", "passages"])

    return messages.mapInArrow(read, f"message_id {kind_of(messages, 'message_id')}, text string, "
                               "passages array<struct<level: int, start: int, end: int, rank: int, key: binary>>")


def quotes(messages: DataFrame) -> DataFrame:
    """message_id and quotes of each message from ``parsed`` that quotes an earlier one: level, words (how many), start and original.

    Of passages inside each other only the longest that is found counts.
    """
    keys = messages.select("message_id", F.inline("passages"))
    # Stored before the join, so that Spark can split a passage that very many quote.
    originals = saved(keys.filter("level = 0").groupBy("key").agg(F.min("message_id").alias("original")), "originals")
    found = keys.filter("level > 0").join(originals, "key").filter("original < message_id").groupBy("message_id").agg(F.sort_array(F.collect_list(
        F.struct("level", "start", (-F.col("end")).alias("end"), "rank", "original"))).alias("found"))
    kind = f"array<struct<level: int, words: int, start: int, original: {kind_of(messages, 'message_id')}>>"
    start = F.struct(F.lit(0).alias("level"), F.lit(0).alias("end"), F.array().cast(kind).alias("kept"))

    def longest(state, x):
        new = F.struct(x["level"].alias("level"), (-x["end"]).alias("end"), F.concat(state["kept"], F.array(F.struct(
            x["level"].alias("level"), (-x["end"] - x["start"]).alias("words"), x["start"].alias("start"), x["original"].alias("original")))).alias("kept"))
        return F.when((x["level"] == state["level"]) & (-x["end"] <= state["end"]), state).otherwise(new)

    return found.select("message_id", F.aggregate("found", start, longest, lambda state: state["kept"]).alias("quotes"))


def conversations(messages: DataFrame) -> DataFrame:
    """Each message without quotes, in its conversation.

    ``messages`` needs message_id, which must grow with time, and text; other columns
    are ignored. Returns one row per different message: message_id, reply_to (the message
    with most of the quoted words of the lowest level that is found; null if no earlier message has any),
    conversation_id (the first message of the chain of replies), depth (replies before it),
    text (own lines, blank edges cut) and quoted (all messages that it quotes, at any level, in order). Of
    messages with equal words the earliest beside the same quote counts, else the earliest. In order of
    conversation_id, depth and message_id every message follows the one that it answers. Equal
    rows count once; of rows with equal message_id the one with the smallest text stays; a null
    message_id is left out; a null text is empty.
    """
    messages = saved(parsed(messages.filter("message_id is not null").groupBy("message_id").agg(F.min("text").alias("text"))), "messages")
    best = F.array_min(F.transform("quotes", lambda x: F.struct(x["level"], -x["words"], x["start"], x["original"].alias("original"))))
    replies = saved(quotes(messages).select("message_id", best["original"].alias("reply_to"), F.array_sort(F.array_distinct(
        F.transform("quotes", lambda x: x["original"]))).alias("quoted")), "replies")

    # Every round doubles how far back the unfinished chains of replies are known.
    answers = replies.select(F.col("message_id").alias("first"), F.lit(True).alias("open"))
    chain = saved(replies.select("message_id", F.col("reply_to").alias("first"), F.lit(1).cast("long").alias("depth")).join(
        answers, "first", "left").select("message_id", "first", "depth", F.coalesce("open", F.lit(False)).alias("open")), "chains")
    while not (unfinished := chain.filter("open")).isEmpty():
        further = chain.toDF("first", "further", "more", "still_open")
        longer = unfinished.join(further, "first").select("message_id", "further", F.col("depth") + F.col("more"), "still_open")
        chain = saved(chain.filter("not open").union(longer), "chains")
    chain = chain.drop("open")
    return messages.join(replies, "message_id", "left").join(chain, "message_id", "left").select(
        "message_id", "reply_to", F.coalesce("first", "message_id").alias("conversation_id"),
        F.coalesce("depth", F.lit(0)).cast("long").alias("depth"), "text", F.coalesce("quoted", F.array()).alias("quoted"))
