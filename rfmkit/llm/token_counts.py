"""Exact token counts at every prefix of a text.

For each text a table holds, at every character, how many tokens the text up to
there encodes to. The whole count, "is it over the limit" and "where must it be
cut to fit a budget" are then look-ups in that table; nothing is encoded again.

The table is built by dynamic programming over byte-pair tokens. The last token
of a word's first i bytes is the one token that ends there and that byte-pair
merging keeps apart from the last token of what lies before it, so each position
needs only earlier ones. Words repeat, so a worker keeps the tables of words it
has met, up to a fixed number.
"""

from __future__ import annotations

import functools
import json
import math
import os
import re
import sys
import unicodedata
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmkit.llm.common import kind_of, slices, tokenizer_dir
from rfmkit.session import table_path

WORD_END = "</w>"
#: How the tokenizer splits words; ``piece_patterns`` splits alike with the standard library.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: What the tokenizer takes for white space; Python adds the file separators.
SPACES = " \t\n\x0b\x0c\r\x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
#: Characters of text that a worker takes at a time.
TEXT_AT_A_TIME = 3_000_000
#: Words whose tables one worker keeps before it starts afresh.
WORDS_KEPT = 800_000
PAIRS_KEPT = 2_000_000


def byte_alphabet() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


@functools.cache
def piece_patterns() -> tuple[re.Pattern, re.Pattern, re.Pattern]:
    """Words as WORDS splits them, each with the white space before it.

    Python counts numbers such as a half as letters and file separators as white
    space. The second pattern minds that, the faster first one serves texts in which
    the third finds none of them, nor characters beyond the basic plane.
    """
    codes = [c for c in range(0x80, sys.maxunicode + 1) if unicodedata.category(chr(c)) in ("Nl", "No")]
    firsts, lasts = sorted({*codes} - {c + 1 for c in codes}), sorted({*codes} - {c - 1 for c in codes})
    numbers = "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(firsts, lasts, strict=True))
    pattern = r"{space}*(?:'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_{odd}]+|[\d{odd}]|(?:[^\w\s]|[_{gaps}])+)|{space}+"
    space = f"[{SPACES}]"
    return (re.compile(pattern.format(space=r"\s", odd="", gaps="")),
            re.compile(pattern.format(space=space, odd=numbers, gaps=r"\x1c-\x1f")),
            re.compile("[" + "".join(chr(c) for c in codes if c < 0x10000) + r"\x1c-\x1f\U00010000-\U0010ffff]"))


def normalised(text: str) -> str:
    """The text composed (NFC) and in lower case, letter by letter."""
    return text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class PrefixCounter:
    """Counts the tokens of every prefix under one word-end byte-pair tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != WORD_END:
            raise ValueError(f"{path} is not a byte-pair tokenizer with word ends")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.rank = {pair: k for k, pair in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in reversed(merges)}
        self.letters = byte_alphabet()
        self.usable: dict[str, bool] = {t: True for t in model["vocab"] if t not in self.parts}
        usable = [t for t in model["vocab"] if self._is_usable(t)]
        self.inner = {t for t in usable if not t.endswith(WORD_END)}
        self.final = {t.removesuffix(WORD_END) for t in usable if t.endswith(WORD_END)}
        self.longest = max(map(len, self.inner | self.final))
        self.apart: dict[tuple[str, str], bool] = {}
        self.tables: dict[str, tuple[int, bytes]] = {}
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        if pattern != WORDS:
            raise ValueError(f"{path} splits words by another pattern: {pattern}")
        self.pieces, self.odd_pieces, self.odd = piece_patterns()

    @functools.cache
    def _ends(self, token: str, first: bool) -> list[tuple[str, float, int]]:
        """The parts that stand at one end of a token while it is merged: each with the rank
        of the merge that takes it in and the rank of the merge that made it."""
        found, until = [], math.inf
        while token in self.parts:
            made = self.rank[self.parts[token]]
            found.append((token, until, made))
            until, token = made, self.parts[token][0 if first else 1]
        return [*found, (token, until, -1)]

    def _crossed(self, left: str, right: str, joined_at: float) -> bool:
        """Does merging join the two tokens' touching ends before each is complete?

        Two touching ends merge if both stand at the same time and their rank comes
        before that of the merge that takes either of them into its own token; among
        equal ranks the leftmost pair merges first.
        """
        rank = self.rank
        for end, end_until, end_made in self._ends(left, False):
            for start, start_until, start_made in self._ends(right, True):
                at = rank.get((end, start))
                if at is not None and at < min(joined_at, end_until) and at <= start_until and (
                        end_made <= start_until and start_made <= end_until):
                    return True
        return False

    def _is_usable(self, token: str) -> bool:
        """Does the token's own text encode to just that token?"""
        known = self.usable.get(token)
        if known is None:
            left, right = self.parts[token]
            known = self._is_usable(left) and self._is_usable(right) and not self._crossed(
                left, right, self.rank[left, right])
            self.usable[token] = known
        return known

    def _stay_apart(self, *pair: str | int) -> bool:
        """Are two neighbouring tokens left as they are? A third item marks the right one as a word's end."""
        known = self.apart.get(pair)
        if known is None:
            if len(self.apart) >= PAIRS_KEPT:
                self.apart.clear()
            left, right = pair[0], pair[1] + WORD_END * (len(pair) - 2)
            known = self.apart[pair] = not self._crossed(left, right, float("inf"))
        return known

    def learn(self, pieces: set[str]) -> None:
        """Add the tables of new pieces. In sorted order each shares its first letters' table with the one before."""
        if len(self.tables) > WORDS_KEPT:
            self.tables.clear()
        inner, final, longest, apart, letters = self.inner, self.final, self.longest, self.apart, self.letters
        earlier, last, count, closed, steps = "", [""], [0], [0], bytearray()
        for piece in sorted(pieces - self.tables.keys(), key=lambda piece: piece.lstrip(SPACES)):
            word = piece.lstrip(SPACES)
            text = word if word.isascii() and word.isprintable() else "".join([letters[b] for b in word.encode("utf-8", "surrogatepass")])
            same = 0
            for a, b in zip(earlier, text):
                if a != b:
                    break
                same += 1
            del last[same + 1:], count[same + 1:], closed[same + 1:], steps[2 * same:]
            for end in range(same + 1, len(text) + 1):
                inside = ending = None
                for start in range(end - longest if end > longest else 0, end):
                    token = text[start:end]
                    if inside is None and token in inner and (
                            not start or apart.get((last[start], token)) or self._stay_apart(last[start], token)):
                        inside, so_far = token, count[start] + 1
                    if ending is None and token in final and (
                            not start or apart.get((last[start], token, 1)) or self._stay_apart(last[start], token, 1)):
                        ending = count[start] + 1
                    if inside is not None and ending is not None:
                        break
                last.append(inside)
                count.append(so_far)
                steps += (ending - closed[-1]).to_bytes(2, "little", signed=True)
                closed.append(ending)
            earlier = text
            table = bytes(steps)
            if text is not word:
                at_ends = [closed[n] for n in accumulate(len(c.encode("utf-8", "surrogatepass")) for c in word)]
                table = np.diff(at_ends, prepend=0).astype("<i2").tobytes()
            self.tables[piece] = bytes(2 * (len(piece) - len(word))) + table

    def split(self, text: str) -> list[str]:
        """The normalised text in pieces, one for each word."""
        text = normalised(text)
        return (self.odd_pieces if self.odd.search(text) else self.pieces).findall(text)

    def prefix_counts(self, texts: list[str]) -> list[np.ndarray]:
        """Per text, the token count at each character of the text as the tokenizer normalises it.

        White space is kept as it is. Inside a special token's text the count is
        that before it; it rises at its end.
        """
        split = [self.special.split(text) if self.special else [text] for text in texts]
        found = [[part if k % 2 else self.split(part) for k, part in enumerate(parts)]
                 for parts in split]
        self.learn(set().union(*(pieces for parts in found for pieces in parts[::2])))
        table = self.tables.__getitem__
        return [np.frombuffer(b"".join([
            np.eye(1, len(part), len(part) - 1, dtype="<i2").tobytes() if k % 2 else b"".join(map(table, part))
            for k, part in enumerate(parts)]), "<i2").cumsum(dtype=np.int64) for parts in found]


@functools.lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounter:
    """One counter per worker and tokenizer file."""
    return PrefixCounter(path)


def token_counts(docs: DataFrame, tokenizer: str, budget: int) -> DataFrame:
    """Token count of every whole text and where it must be cut to fit ``budget`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row, repeated rows included: doc_id, n_bytes (UTF-8), n_tokens,
    over_limit (n_tokens > budget) and fits_chars, the length of the longest prefix
    of the normalised text with at most ``budget`` tokens. A null text counts as empty.
    ``tokenizer`` is the path of a ``tokenizers`` JSON file that every worker can read.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = counter(tokenizer)
        for batch in batches:
            for rows in slices(batch, "text", TEXT_AT_A_TIME):
                texts = [text or "" for text in rows.column("text").to_pylist()]
                counts = tables.prefix_counts(texts)
                totals = np.array([c[-1] if len(c) else 0 for c in counts], np.int64)
                fits = [len(c) if total <= budget else int(np.flatnonzero(np.append(0, c) <= budget)[-1])
                        for c, total in zip(counts, totals, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array([len(t.encode("utf-8", "surrogatepass")) for t in texts], pa.int64()),
                     pa.array(totals), pa.array(totals > budget), pa.array(fits, pa.int64())],
                    names=["doc_id", "n_bytes", "n_tokens", "over_limit", "fits_chars"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        counted, f"doc_id {kind_of(docs, 'doc_id')}, n_bytes long, n_tokens long, over_limit boolean, fits_chars long")


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents under the lower-case word tokenizer, against a 2,048-token limit."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return token_counts(docs, os.path.join(tokenizer_dir(), "word_bpe_49k.json"), budget=2048)
