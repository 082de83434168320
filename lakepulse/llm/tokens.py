"""Token ids in Parquet: one list of ids per document, in document order.

The ids of a corpus form one long sequence.  Each file holds a range of document ids in
ascending order, so a reader finds any document by its page index and may read lengths and
offsets alone.  Token ids are dictionary-encoded (a few thousand ids make up most of a corpus),
the ascending columns are delta-encoded, and row groups and pages are kept small enough to
fetch single documents.
"""

from __future__ import annotations

import os
import string
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .textdata import slices

END_ID = 1
CACHED_WORDS = 400_000
CACHED_BYTES = 64 << 20
# Every batch is looked up in the whole memory of words, so small ones are not worth it.
BATCH_BYTES = 4 << 20
BATCH_ROWS = 10_000
LETTERS = "[A-Za-zÀ-ÖØ-öø-ɏ]+"
MARKS = r"[!-/:-@\[-`{-~]"
ROW_GROUP_BYTES = 16 << 20
PAGE_ROWS = 2_000
FILE_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, tokens array<int>"


def ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all given ranges, one after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(begins - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class WordTokenizer:
    """Encodes texts word by word, each distinct word once.

    This suits tokenizers that drop white space and split at it, so that a word's ids do not
    depend on its neighbours.  Where the tokenizer ignores case and parts letters from punctuation,
    ``Word``, ``word,`` and ``word.`` share the ids of ``word``.  New words are encoded together and told
    apart by their offsets.  Once it holds ``CACHED_WORDS`` or ``CACHED_BYTES``, the memory keeps only words
    that more than one batch has used.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        joined, apart = (" ".join(form + mark for mark in string.punctuation) for form in ("Né", "né "))
        self.parts_marks = self.tokenizer.encode(joined).ids == self.tokenizer.encode(apart).ids
        self.words = pa.array([], pa.string())
        self.begins, self.sizes, self.used = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def forget(self) -> None:
        """Drops the words that a single batch has used."""
        kept = np.flatnonzero(self.used > 1)
        if len(kept) > CACHED_WORDS // 2:
            kept = kept[:0]
        sizes = self.sizes[kept]
        self.ids = self.ids[ranges(self.begins[kept], sizes)]
        self.words = self.words.take(pa.array(kept))
        self.begins, self.sizes, self.used = np.cumsum(sizes) - sizes, sizes, np.ones(len(kept), np.int64)

    def learn(self, new: pa.Array) -> None:
        """Adds the ids of words not seen before."""
        words = new.to_pylist()
        code = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        begins = np.cumsum([0, *map(len, words)])[:-1] + np.arange(len(words))
        owner = np.searchsorted(begins, np.fromiter((o[0] for o in code.offsets), np.int64, len(code)), "right") - 1
        sizes, found = np.bincount(owner, minlength=len(words)), np.array(code.ids, np.int32)
        self.words = pa.concat_arrays([self.words, new])
        self.begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes, self.ids = np.concatenate([self.sizes, sizes]), np.concatenate([self.ids, found])
        self.used = np.concatenate([self.used, np.zeros(len(words), np.int64)])

    def split(self, words: pa.Array) -> pa.ListArray:
        """Each word as it is encoded: in lower case and without the marks at its end, which follow it."""
        if self.parts_marks:
            # Only Latin letters: others may join with what follows, or be no letters to the tokenizer.
            words = pc.if_else(pc.match_substring_regex(words, f"^{LETTERS}{MARKS}*$"), pc.ascii_lower(words), words)
            words = pc.replace_substring_regex(words, f"^({LETTERS})({MARKS}+)$", r"\1 \2")
        return pc.ascii_split_whitespace(words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and the number of ids of each text."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten().dictionary_encode()
        parts = self.split(words.dictionary)
        pieces = parts.flatten().dictionary_encode()
        if len(self.words) > CACHED_WORDS or self.words.nbytes > CACHED_BYTES:
            self.forget()
        known = pc.index_in(pieces.dictionary, self.words).fill_null(-1).to_numpy().astype(np.int64)
        new = known < 0
        if new.any():
            known[new] = len(self.words) + np.arange(new.sum())
            self.learn(pieces.dictionary.filter(pa.array(new)))
        self.used[known] += 1
        piece = known[pieces.indices.to_numpy()]
        upto = np.concatenate([[0], np.cumsum(self.sizes[piece])])[parts.offsets.to_numpy()]
        ids = self.ids[ranges(self.begins[piece], self.sizes[piece])]
        word = words.indices.to_numpy()
        lengths = np.diff(upto)[word]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(pc.list_value_length(split).to_numpy())]
        return ids[ranges(upto[word], lengths)], np.diff(ends, prepend=0)


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, kept for its next tasks."""
    return WordTokenizer(path)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, codec: str = "zstd") -> None:
    """Encodes every text and writes the ids below ``path`` in ascending order of ``doc_id``.

    Null and empty texts hold the end id alone.  Repeated ids stay, ordered by their text; null
    ids come first.  Other columns are not read.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(n, "doc_id", F.xxhash64("text"))

    def encode(batches):
        words, shard, offset = word_tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        for part in slices(batches, most_bytes=BATCH_BYTES, most_rows=BATCH_ROWS):
            ids, lengths = words.encode(part["text"])
            ends = np.cumsum(lengths)
            ids = np.insert(ids, ends, end_id)
            lengths = lengths + 1
            ends = np.cumsum(lengths)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(np.full(len(ends), shard, np.int32)), pa.array(offset + ends - lengths), pa.array(lengths),
                 pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids, pa.int32()))],
                names=["doc_id", "shard", "offset", "n_tokens", "tokens"],
            )
            offset += int(ends[-1])

    (
        ordered.sortWithinPartitions("doc_id", F.xxhash64("text")).mapInArrow(encode, FILE_SCHEMA)
        .write.option("compression", codec)
        .option("parquet.writer.version", "v2")
        .option("parquet.enable.dictionary", "false")
        .option("parquet.enable.dictionary#tokens.list.element", "true")
        .option("parquet.block.size", str(ROW_GROUP_BYTES))
        .option("parquet.page.row.count.limit", str(PAGE_ROWS))
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Rows of ``doc_id, start, n_tokens, tokens``; ``start`` counts the ids of all documents before.

    The shards' totals (one row per file) are read from the small columns alone.
    """
    stored = spark.read.schema(FILE_SCHEMA).parquet(path)
    totals = stored.groupBy("shard").agg(F.max(F.col("offset") + F.col("n_tokens")).alias("total")).collect()
    bases, total = [], 0
    for r in sorted(totals):
        bases.append((r["shard"], total))
        total += r["total"]
    bases = spark.createDataFrame(bases, "shard int, base long")
    return stored.join(F.broadcast(bases), "shard").select("doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "tokens")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Replaces ``tokens`` by ``ids_crc32``, the checksum of the ids as little-endian 32-bit integers."""

    def check(batches):
        for batch in batches:
            lists = batch["tokens"]
            ids = np.ascontiguousarray(lists.flatten().to_numpy().astype("<u4"))
            ends = np.cumsum(pc.list_value_length(lists).to_numpy())
            sums = [zlib.crc32(ids[a:b]) for a, b in zip([0, *ends[:-1]], ends)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")
