"""Tell the language of documents from their words, and from letter groups where words are unknown."""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rfmkit.llm.common import kind_of, saved, slices
from rfmkit.session import table_path

UNDETERMINED = "und"
#: About so many different labelled texts of each language are learned from, chosen evenly by a hash of their text.
TRAINING_DOCUMENTS = 20_000
#: Most frequent words learned of each language; None learns all.
WORDS_PER_LANGUAGE = 30_000
#: Words that occur once are left out if a language has this many others; they are mostly names and typing errors.
ENOUGH_WORDS = 1_000
#: Lengths of letter groups, longest first; a word's edges count as letters.
GROUPS = (5, 4, 3, 2, 1)
WORD = re.compile(r"[^\W\d_]+")
#: Words whose scores a worker keeps before it starts afresh.
WORDS_KEPT = 1_000_000


class Scores(dict):
    """Number of each word in flat tables that say in which languages it occurs, and how much that speaks for them.

    A word's log frequency in a language is a base value, the same for all words that do not occur there,
    plus a gain if it does. So a word takes room only for its own languages. A word that
    was not learned gets the mean of its longest letter groups that were.
    """

    def __init__(self, counts: list[tuple[str, str, int]]):
        super().__init__()
        self.languages = sorted({lang for lang, _, _ in counts})
        place = {lang: k for k, lang in enumerate(self.languages)}
        words: dict[str, dict[int, int]] = {}
        groups: dict[int, dict[str, dict[int, int]]] = {n: {} for n in GROUPS}
        for lang, word, count in counts:
            at = place[lang]
            words.setdefault(word, {})[at] = count
            for n, found in groups.items():
                for group in self.letter_groups(word, n):
                    own = found.setdefault(group, {})
                    own[at] = own.get(at, 0) + count
        # One base for words, one for each length of letter groups, and none for words of which nothing is known.
        self.base = np.array([*(self.base_of(found) for found in (words, *groups.values())), np.zeros(len(place))])
        self.groups = groups
        self.first, self.count, self.kind, self.where, self.gain = (array(code) for code in "qqqqd")
        for word, own in words.items():
            self.add(word, 0, own.keys(), [self.gain_of(count) for count in own.values()])
        self.known = len(self)

    @staticmethod
    def letter_groups(word: str, n: int) -> list[str]:
        word = f" {word} " if n > 1 else word
        return [word[k:k + n] for k in range(len(word) - n + 1)]

    @staticmethod
    def gain_of(count: int) -> float:
        return math.log(2 * count + 1)

    def base_of(self, found: dict[str, dict[int, int]]) -> np.ndarray:
        """Log frequency, smoothed, in each language of an item that does not occur there."""
        total = np.full(len(self.languages), 0.5 * max(1, len(found)))
        for own in found.values():
            for at, count in own.items():
                total[at] += count
        return np.log(0.5 / total)

    def add(self, word: str, kind: int, where: Iterable[int], gain: list[float]) -> int:
        self.first.append(len(self.where))
        self.where.extend(where)
        self.gain.extend(gain)
        self.count.append(len(gain))
        self.kind.append(kind)
        self[word] = len(self.first) - 1
        return len(self.first) - 1

    def __missing__(self, word: str) -> int:
        for kind, n in enumerate(GROUPS, 1):
            found = [self.groups[n][g] for g in self.letter_groups(word, n) if g in self.groups[n]]
            if found:
                gains: dict[int, float] = {}
                for own in found:
                    for at, count in own.items():
                        gains[at] = gains.get(at, 0.0) + self.gain_of(count) / len(found)
                return self.add(word, kind, gains.keys(), [*gains.values()])
        return self.add(word, len(GROUPS) + 1, (), [])

    def forget(self) -> None:
        """Drop the scores of words that were not learned."""
        for word in [word for word, k in self.items() if k >= self.known]:
            del self[word]
        end = self.first[self.known] if self.known < len(self.first) else len(self.where)
        del self.first[self.known:], self.count[self.known:], self.kind[self.known:], self.where[end:], self.gain[end:]

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and its share of the likelihood, per text."""
        if len(self) > self.known + WORDS_KEPT:
            self.forget()
        split = [WORD.findall((text or "").lower()) for text in texts]
        numbers = [np.fromiter(map(self.__getitem__, words), np.int64, len(words)) for words in split]
        first, count, kind, where, gain = map(np.array, (self.first, self.count, self.kind, self.where, self.gain))
        found = []
        for text, words in zip(numbers, split, strict=True):
            if not self.languages or not any(c.isalpha() for word in words for c in word):
                found.append((UNDETERMINED, 0.0))
                continue
            size = count[text]
            flat = np.repeat(first[text] - (np.cumsum(size) - size), size) + np.arange(size.sum())
            total = np.bincount(kind[text], minlength=len(self.base)) @ self.base + np.bincount(
                where[flat], gain[flat], minlength=len(self.languages))
            best = int(total.argmax())
            found.append((self.languages[best], float(1 / np.exp(np.minimum(0, total - total[best])).sum())))
        return found


def learn(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS,
          most_words: int | None = WORDS_PER_LANGUAGE) -> list[tuple[str, str, int]]:
    """The most frequent words of each language with their counts, from an even sample of about ``documents`` different texts of each.

    ``labelled`` has text and lang; rows without either are left out. Every language is learned, if only
    from one short text. ``most_words`` is the number of words of each, None for all.
    """
    labelled = labelled.filter("lang is not null and text is not null").select("lang", "text")
    shares = labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts")).select("lang", (
        F.least(F.lit(1.0), documents / F.greatest(F.lit(1), "texts")) * (1 << 30)).cast("long").alias("share"))
    shares = saved(shares, "language-shares")
    labelled = labelled.join(shares, "lang").filter(
        F.pmod(F.xxhash64(F.lit("sample"), "text"), F.lit(1 << 30)) < F.col("share")).select("lang", "text").distinct()
    words = labelled.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    ranked = words.groupBy("lang", "word").count().withColumn("rank", F.row_number().over(by_count))
    found = ranked.filter((F.col("count") > 1) | (F.col("rank") <= ENOUGH_WORDS))
    if most_words is not None:
        found = found.filter(F.col("rank") <= most_words)
    return [tuple(row) for row in found.drop("rank").collect()]


@lru_cache(maxsize=1)
def scores_of(model: Broadcast) -> Scores:
    """One set of scores per worker and model."""
    return Scores(model.value)


def identify(docs: DataFrame, counts: list[tuple[str, str, int]]) -> DataFrame:
    """Language of every whole text, from word counts that ``learn`` returns.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row per
    input row: doc_id, lang_pred (``und`` for a null text or one without letters) and score, the
    share of the likelihood that the language has among those learned.
    """
    model = docs.sparkSession.sparkContext.broadcast(counts)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = scores_of(model)
        for batch in batches:
            for rows in slices(batch, "text", 2_000_000):
                found = scores.predict(rows.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                    names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        predicted, f"doc_id {kind_of(docs, 'doc_id')}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A third of all documents that nothing is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    found = identify(docs, learn(docs.filter(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
