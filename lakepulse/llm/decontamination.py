"""Finds benchmark passages inside documents with a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words.  A document can hold a window only
if it holds the window's rarest word, so that word alone (the prefix of an all-of-them
containment) is joined with the documents' words.  Each candidate position is then bounded by
the word's place in the window and by the document's length, must hold the second rarest word
at its place, and is verified word by word.

The windows are broadcast in blocks of about ``BLOCK_BYTES``, so a task's memory does not grow with the
benchmark; the documents are read once per block.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
BLOCK_BYTES = 16 << 20

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# What separates words: every ASCII character but digits and letters.
WORD_BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """Words of a text as written; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def plain(words: Column) -> Column:
    """Words joined by spaces with A-Z lower-cased, the form in which they are compared.

    Only built-in functions that compile with the plan stand here: a lambda would take the
    join below out of generated code and copy a whole text for each of its words.
    """
    return F.translate(F.array_join(words, " "), UPPER, UPPER.lower())


def item_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows (``window``: words joined by spaces) with the ids of their items.

    An item shorter than a window is one window; an item without words has none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), text_words(F.col("text")).alias("w"))
    items = items.where(F.size("w") > 0)
    last = F.greatest(F.size("w") - window_words, F.lit(0))
    cut = F.transform(F.sequence(F.lit(0), last), lambda i: plain(F.slice("w", i + 1, window_words)))
    return items.select("item", F.explode(cut).alias("window")).groupBy("window").agg(F.collect_set("item").alias("items"))


def _window_hits(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Every occurrence of a block's windows in the texts, and one row at least for each text."""
    # Words meet by their full lower case, which is quicker over whole texts than lower-casing
    # A-Z alone and misses nothing; the check below compares the exact form.
    parts = F.split("window", " ")
    vocabulary = windows.select(F.explode(parts).alias("word")).select(F.lower("word").alias("word")).distinct()
    counts = (
        texts.select(F.explode("words").alias("word")).select(F.lower("word").alias("word"))
        .join(F.broadcast(vocabulary), "word")
        .groupBy("word").count()
    )
    rarest = (
        windows.select("window", "items", F.posexplode(parts).alias("place", "word"))
        .withColumn("word", F.lower("word"))
        .join(counts, "word", "left")
        .groupBy("window")
        .agg(
            F.sort_array(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("seen"), "word", "place"))).alias("prefix"),
            F.first("items").alias("items"),
        )
        .withColumn("first", F.col("prefix")[0])
        .withColumn("second", F.col("prefix")[F.least(F.lit(1), F.size("prefix") - 1)])
        .where("first.seen > 0")
        .select(
            "window", "items", F.col("first.word").alias("word"), F.col("first.place").alias("place"), F.size("prefix").alias("length"),
            F.col("second.word").alias("next_word"), F.col("second.place").alias("next_place"),
        )
        .checkpoint()
    )

    # The first word of a document always passes, so documents without a match keep a row.
    start = F.col("pos") - F.col("place")
    length = F.col("length")
    fits = (start >= 0) & (start + length <= F.size("words"))
    beside = F.lower(F.get("words", start + F.col("next_place"))) == F.col("next_word")
    holds = F.when(fits & beside, plain(F.slice("words", start + 1, length)) == F.col("window"))
    return (
        texts.select("doc_id", "text_hash", "words", F.posexplode_outer("words").alias("pos", "word"))
        .withColumn("word", F.lower("word"))
        .join(F.broadcast(rarest), "word", "left")
        .where(holds | F.col("pos").isNull() | (F.col("pos") == 0))
        .select(
            "doc_id", "text_hash", F.size("words").alias("n_words"),
            F.when(holds, F.struct(start.alias("start"), (start + length).alias("end"))).alias("span"),
            F.when(holds, F.col("items")).alias("items"),
        )
    )


def find_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: ``doc_id, text_hash, n_words, n_hit, items``.

    ``n_hit`` counts the words inside any occurrence of a window and ``items`` holds the
    sorted ids (as strings) of the items with occurring windows.  A null or wordless text has
    zero words.  Rows equal in id and text give one row; an empty benchmark hits nothing.
    """
    windows = item_windows(benchmark, window_words).checkpoint()
    size = windows.agg(F.sum(F.octet_length("window") + F.octet_length(F.array_join("items", ",")))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES) or 1
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), text_words(F.col("text")).alias("words"))

    block = F.pmod(F.xxhash64("window"), F.lit(blocks))
    hits = reduce(DataFrame.unionAll, [_window_hits(texts, windows.where(block == b)) for b in range(blocks)])
    # Spans in order: each adds what lies beyond the furthest end so far.
    covered = F.aggregate(
        F.sort_array("spans"),
        F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
        lambda acc, s: F.struct(
            (acc["total"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], acc["end"]))).alias("total"),
            F.greatest(acc["end"], s["end"]).alias("end"),
        ),
        lambda acc: acc["total"],
    )
    return (
        hits.groupBy("doc_id", "text_hash", "n_words")
        .agg(F.collect_set("span").alias("spans"), F.collect_set("items").alias("sets"))
        .select("doc_id", "text_hash", "n_words", covered.alias("n_hit"), F.sort_array(F.array_distinct(F.flatten("sets"))).alias("items"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no benchmark window, with their own columns."""
    found = find_passages(docs, benchmark, window_words).where("n_hit > 0")
    found = found.select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"))
    same = docs["doc_id"].eqNullSafe(found["_doc"]) & (F.xxhash64(docs["text"]) == found["_hash"])
    return docs.join(found, same, "left_anti")
