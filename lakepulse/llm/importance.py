"""Draws documents that resemble a target collection, by importance resampling over hashed n-grams.

Every run of one to three words falls into a bucket by its CRC-32.  A bucket's gain is how much more
often the target's texts fall into it than the corpus does; a document's weight is the sum of its
gains, and adding Gumbel noise to the weights draws without replacement in proportion to them.

Texts are read by an Aho-Corasick automaton over their distinct words, each bounded by delimiters and
carrying its checksum and length.  The checksum of a run of words is composed from those of its
neighbours, so no run is ever spelled out.
"""

from __future__ import annotations

import zlib
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranks import with_places
from .textdata import slices
from .words import plain_bytes

BUCKETS = 10_000
LONGEST_RUN = 3
FEWEST_WORDS = 20
PERCENT = 5
SEED = 42
# Words up to this length are appended to a checksum through tables, longer ones byte by byte.
TABLE_BYTES = 48


def _shift_tables() -> np.ndarray:
    """For each length and each byte of a checksum, what that byte becomes when so many bytes follow."""
    zeros = [bytes(k) for k in range(TABLE_BYTES + 1)]
    after = lambda k, value: zlib.crc32(zeros[k], value) ^ zlib.crc32(zeros[k])
    return np.array([[[after(k, b << 8 * j) for b in range(256)] for j in range(4)] for k in range(TABLE_BYTES + 1)], np.uint32)


SHIFT = _shift_tables()


class Dictionary:
    """The distinct words of some texts with their checksums, lengths and automaton."""

    def __init__(self, texts: bytes):
        self.words = list(set(texts.split()))
        self.crc = np.fromiter(map(zlib.crc32, self.words), np.uint32, len(self.words))
        self.after_space = np.fromiter((zlib.crc32(b" " + w) for w in self.words), np.uint32, len(self.words))
        self.length = np.fromiter(map(len, self.words), np.int64, len(self.words)) + 1
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, word in enumerate(self.words):
            self.automaton.add_word(f" {word.decode('latin-1')} ", number)
        if self.words:
            self.automaton.make_automaton()

    def scan(self, texts: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Where each word of the texts ends, and its number."""
        if not self.words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        found = np.fromiter(chain.from_iterable(self.automaton.iter(texts.decode("latin-1"))), np.int64)
        return found[::2], found[1::2]

    def extend(self, crc: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Checksums of runs of words once a space and the next word follow."""
        length = self.length[word]
        table = np.minimum(length, TABLE_BYTES)
        out = self.after_space[word]
        for j in range(4):
            out = out ^ SHIFT[table, j, (crc >> np.uint32(8 * j)) & np.uint32(255)]
        for i in np.flatnonzero(length > TABLE_BYTES):
            out[i] = zlib.crc32(b" " + self.words[word[i]], int(crc[i]))
        return out


def text_buckets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all runs of words, the document each lies in, and the documents' numbers of words."""
    plain = [plain_bytes(t) for t in texts]
    joined = b" " + b" ".join(plain) + b" "
    dictionary = Dictionary(joined)
    ends, word = dictionary.scan(joined)
    owner = np.searchsorted(np.cumsum([len(p) + 1 for p in plain]), ends)
    crc = dictionary.crc[word]
    buckets, owners = [crc % BUCKETS], [owner]
    for more in range(1, LONGEST_RUN):
        crc = dictionary.extend(crc[: max(len(word) - more, 0)], word[more:])
        same = owner[more:] == owner[: len(crc)]
        buckets.append((crc % BUCKETS)[same])
        owners.append(owner[more:][same])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(owners), np.bincount(owner, minlength=len(texts))


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many runs of words of all documents fall into each bucket."""

    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for part in slices(batches):
            total += np.bincount(text_buckets(part["text"].to_pylist())[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    found = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for r in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r["bucket"]] = r["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier a bucket is in the target than in the corpus."""
    s, t = corpus.astype(np.float64), target.astype(np.float64)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document."""

    def measure(batches):
        for part in slices(batches):
            buckets, owner, n_words = text_buckets(part["text"].to_pylist())
            weight = np.zeros(len(n_words), np.int64)
            np.add.at(weight, owner, gains[buckets])
            n_features = sum(np.maximum(n_words - n, 0) for n in range(LONGEST_RUN))
            yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, (n_words, n_features, weight))], names=["doc_id", "n_words", "n_features", "weight"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(measure, "doc_id long, n_words long, n_features long, weight long")


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = PERCENT, fewest_words: int = FEWEST_WORDS, seed: int = SEED) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document; ``rank`` is null where not drawn.

    Of the documents with at least ``fewest_words`` words, ``percent`` in a hundred are drawn by
    highest score, ties to the smaller id.  A null text has no words and weight 0.  The noise hangs on the seed
    and the id alone, so reruns agree, and repeated rows have equal scores and neighbouring ranks; a
    null id counts as an empty one and precedes others in ties.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    # Weights are kept: finding the ranges of an order reads its rows twice.
    scored = weigh(docs, gains).checkpoint().withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    able = (F.col("n_words") >= fewest_words).alias("able")
    placed = with_places(scored.select("*", able), F.desc("able"), F.desc("score"), F.asc_nulls_first("doc_id"))
    drawn = percent * placed.where("able").count() // 100
    rank = F.when(F.col("able") & (F.col("place") <= drawn), F.col("place"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
