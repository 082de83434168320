"""The operators applied to a folder of tables, one function of (spark, folder) per job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from . import (
    decontamination, exact, factoring, importance, language, mixing, neighbours, quality, search, simhash, suffixes, tokens,
)

# Names of tokenizer files below the folder in TOKENIZER_DIR.
WORD_TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """The part of the documents that a document belongs to, by its id's checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document without the 50-byte strings that an earlier document holds."""
    cleaned = suffixes.remove_repeated_bytes(table(spark, folder, "documents"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return cleaned.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document without the passages of 35 words that occur anywhere else."""
    cleaned = factoring.remove_repeated_passages(table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cleaned.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def identified_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the three quarters that are not held out."""
    docs = table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language.train(docs.where(~held_out))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read from the written files."""
    path = fresh_dir(spark, "tokens")
    tokens.write_tokens(table(spark, folder, "documents"), path, f"{os.environ['TOKENIZER_DIR']}/{WORD_TOKENIZER}")
    return tokens.token_checksums(tokens.read_tokens(spark, path))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled four fifths not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = table(spark, folder, "labels").select("doc_id", "quality")
    model = quality.train(docs.where(~held_out).join(labels, "doc_id"))
    scored = quality.score_quality(docs.withColumn("held_out", held_out), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document, with its fingerprint in hexadecimal."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and which items."""
    found = decontamination.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", F.col("n_words").cast("long"), F.col("n_hit").cast("long"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, found exactly."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors.where(F.col("vec_id") % 100 == 0), vectors)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of the sources by weight takes from every document."""
    plan = mixing.plan_mix(table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return search.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the newest one with the same text, which stays."""
    path = fresh_dir(spark, "digests")
    exact.text_digests(table(spark, folder, "documents")).write.parquet(path)
    digests = spark.read.parquet(path)
    index = exact.DigestIndex(spark, fresh_dir(spark, "digest-index"))
    for load in exact.newest_first(digests):
        index.add(load)
    found = index.verdicts(digests)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, score and rank of every document in a draw of those that resemble the benchmark."""
    return importance.draw_like_target(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
