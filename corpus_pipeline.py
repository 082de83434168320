"""Turns raw documents into token ids for training, stage by stage.

Each stage takes the documents that its predecessor kept and is written as Parquet before the next
one reads it, so a failed run can be resumed from the last finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepulse.llm import decontamination, jobs, language, mixing, simhash, tokens
from lakepulse.session import fresh_dir


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters, or far from the texts of every language."""
    # Own columns pass under other names, as the verdict replaces any that are called like its own.
    own = {c: f"own_{k}" for k, c in enumerate(docs.columns) if c != "text"}
    found = language.identify(docs.withColumnsRenamed(own), language.train(docs)).where(~F.col("rejected"))
    return found.select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of every group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, jobs.table(spark, folder, "benchmark"))


def weighted_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes documents, some of them repeatedly, until every source has its share of words."""
    return mixing.mix_sources(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encodes the mix and returns every document's place and ids from the written files."""
    path = fresh_dir(spark, "mix-tokens")
    tokens.write_tokens(docs, path, f"{os.environ['TOKENIZER_DIR']}/{jobs.WORD_TOKENIZER}")
    return tokens.read_tokens(spark, path)


STAGES = [
    ("known_language", known_language),
    ("one_of_each", one_of_each),
    ("without_benchmarks", without_benchmarks),
    ("weighted_mix", weighted_mix),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs every stage over ``documents`` and returns what the last one wrote."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
