"""From raw documents to packed training sequences, in five stages.

Each stage works on all documents that the one before it kept. Stages are written as
Parquet to the shared work folder, so a lost executor costs only the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rfmkit.llm import decontamination, packing, quality, simhash, suffix_dedup
from rfmkit.llm.common import saved, tokenizer_dir
from rfmkit.session import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and bad lines of the others."""
    return quality.clean_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.without_near_copies(docs)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first occurrence of each passage that documents share."""
    return suffix_dedup.without_passages(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark table."""
    return decontamination.without_benchmark(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 2,048."""
    return packing.pack_texts(docs, os.path.join(tokenizer_dir(), "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", drop_near_copies),
    ("shared passages", cut_shared_passages),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table of the folder."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
