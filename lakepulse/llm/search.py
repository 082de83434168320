"""Ranked lexical search of many queries over a whole corpus, by accumulators and skipping combined.

A first pass writes the corpus as an index of the queries' terms and counts them.  The second pass
searches it shard by shard.  For each query, the scores of its short posting lists are summed term at
a time into accumulators.  These then stand as one list, with the largest sum as its bound, beside the
long lists, and all are read document at a time: lists whose bounds together cannot lift a document
into the best found so far are not walked, only looked up for documents that still can get there.

Scores are whole numbers, so results do not depend on the order of summation.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_dir
from .textdata import slices
from .words import plain_bytes

MOST_RESULTS = 50
# Queries are searched in blocks of about so many terms, which bounds what every task holds.
BLOCK_TERMS = 500_000
# A shard is indexed in memory at a time.
SHARD_DOCS = 1 << 15
SHARD_POSTINGS = 4 << 20
WINDOW_DOCS = 1 << 12
# Posting lists on fewer than one in so many documents of a shard are summed into accumulators.
SHORT_SHARE = 64
NO_ID = np.iinfo(np.int64).min
INDEX = "doc_id long, n_words long, terms array<int>, counts array<int>"


def query_terms(queries: DataFrame) -> DataFrame:
    """``item_id, terms``: the distinct words of every query.

    Rows that share an id are one query with the words of all; a query without words has no row.
    """

    def read(batches):
        for part in slices(batches):
            words = [sorted({w.decode() for w in plain_bytes(t).split()}) for t in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([part["item_id"], pa.array(words, pa.list_(pa.string()))], names=["item_id", "words"])

    words = queries.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    words = words.mapInArrow(read, "item_id string, words array<string>")
    return words.select("item_id", F.explode("words").alias("word")).groupBy("item_id").agg(F.collect_set("word").alias("terms"))


def write_index(docs: DataFrame, vocabulary: dict[str, int], path: str) -> None:
    """Writes every document's number of words and how often it holds each term of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast({w.encode(): i for w, i in vocabulary.items()})

    def read(batches):
        number = shared.value.get
        for part in slices(batches):
            sizes, terms, counts = [], [], []
            for text in part["text"].to_pylist():
                words = plain_bytes(text).split()
                found = Counter(map(number, words))
                found.pop(None, None)
                sizes.append(len(words))
                terms.append(list(found))
                counts.append(list(found.values()))
            lists = [pa.array(x, pa.list_(pa.int32())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sizes, pa.int64()), *lists], names=["doc_id", "n_words", "terms", "counts"])

    docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(read, INDEX).write.parquet(path)


@dataclass
class Best:
    """The best documents of one query so far; ties go to the smaller id."""

    most: int
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @property
    def floor(self) -> int:
        """The least score that can still enter."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 1

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[: self.most]
        self.scores, self.ids = scores[order], ids[order]


class Shard:
    """Posting lists of some documents: for each term the documents, their scores and the best score."""

    def __init__(self, ids: np.ndarray, owner: np.ndarray, terms: np.ndarray, scores: np.ndarray):
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        first = np.flatnonzero(np.diff(terms, prepend=-1))
        bounds = np.maximum.reduceat(scores[order], first).tolist() if len(first) else []
        self.ids, self.docs, self.scores = ids, owner[order], scores[order]
        self.lists = dict(zip(terms[first].tolist(), zip(first.tolist(), [*first[1:].tolist(), len(terms)], bounds)))
        self.sums = np.zeros(len(ids), np.int64)

    def search(self, terms: list[int], best: Best) -> None:
        lists = [self.lists[t] for t in terms if t in self.lists]
        limit = len(self.ids) / SHORT_SHARE
        readers = [(self.docs[a:b], self.scores[a:b], bound) for a, b, bound in lists if b - a >= limit]
        for a, b, _ in lists:
            if b - a < limit:
                self.sums[self.docs[a:b]] += self.scores[a:b]
        held = np.flatnonzero(self.sums) if len(readers) < len(lists) else []
        if len(held):
            readers.append((held, self.sums[held], int(self.sums[held].max())))
            self.sums[held] = 0
        readers.sort(key=lambda r: -r[2])
        # What the lists from each one on can add together.
        rest = np.cumsum([r[2] for r in readers][::-1])[::-1].tolist() if readers else []
        for start in range(0, len(self.ids), WINDOW_DOCS):
            floor = best.floor
            walked = sum(r >= floor for r in rest)
            if not walked:
                break
            totals = np.zeros(min(WINDOW_DOCS, len(self.ids) - start), np.int64)
            for docs, scores, _ in readers[:walked]:
                a, b = np.searchsorted(docs, (start, start + WINDOW_DOCS))
                totals[docs[a:b] - start] += scores[a:b]
            found = np.flatnonzero(totals)
            totals = totals[found]
            for (docs, scores, _), more in zip(readers[walked:], rest[walked:]):
                able = totals + more >= floor
                found, totals = found[able], totals[able]
                if not len(found):
                    break
                at = np.minimum(np.searchsorted(docs, found + start), len(docs) - 1)
                totals += np.where(docs[at] == found + start, scores[at], 0)
            able = totals >= floor
            if able.any():
                best.offer(totals[able], self.ids[found[able] + start])


def shards(batches, weights: np.ndarray, n_docs: int, n_words: int):
    """Cuts stored documents into shards of bounded size and scores their postings."""
    waiting, postings = [], 0

    def build() -> Shard:
        table = pa.Table.from_batches(waiting).combine_chunks()
        n, lists = table["n_words"].to_numpy(), table["terms"].combine_chunks()
        owner = np.repeat(np.arange(len(n)), lists.value_lengths().to_numpy(zero_copy_only=False))
        terms = lists.flatten().to_numpy().astype(np.int64)
        count = table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        length = 100 - 50 + (50 * n * n_docs) // max(n_words, 1)
        scores = weights[terms] * ((1_000_000_000 * count) // (1000 * count + 20 * length[owner]))
        return Shard(table["doc_id"].fill_null(NO_ID).to_numpy(), owner, terms, scores)

    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            part = batch.slice(start, 1024)
            waiting.append(part)
            postings += len(part["terms"].flatten())
            if postings >= SHARD_POSTINGS or len(waiting) * 1024 >= SHARD_DOCS:
                yield build()
                waiting, postings = [], 0
    if waiting:
        yield build()


def _search_block(docs: DataFrame, queries: list, most: int) -> DataFrame:
    spark = docs.sparkSession
    names = sorted({w for q in queries for w in q["terms"]})
    vocabulary = dict(zip(names, range(len(names))))
    path = fresh_dir(spark, "search-index")
    write_index(docs, vocabulary, path)
    index = spark.read.schema(INDEX).parquet(path)

    n_docs, n_words = index.where("n_words > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    weights = np.full(len(names), 0, np.int64)
    for r in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[r["term"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["count"] + 1)))
    shared = spark.sparkContext.broadcast(([q["item_id"] for q in queries], [[vocabulary[w] for w in q["terms"]] for q in queries], weights))

    def search(batches):
        items, terms, weights = shared.value
        found = [Best(most) for _ in items]
        for shard in shards(batches, weights, n_docs, n_words):
            for query, best in zip(terms, found):
                shard.search(query, best)
        for item, best in zip(items, found):
            ids = pa.array(best.ids, mask=best.ids == NO_ID)
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), pa.string()), ids, pa.array(best.scores)], names=["item_id", "doc_id", "score"])

    return index.mapInArrow(search, "item_id string, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, most: int = MOST_RESULTS, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``most`` best documents of every query: ``item_id, rank, doc_id, score``.

    Documents without any of a query's terms are not listed, and neither are queries that nothing
    matches.  Each row of ``docs`` is a document of its own, so repeated rows are ranked side by
    side; null ids are listed as null and come first among equal scores.  Null and empty texts hold
    no words.  The corpus is read once per ``block_terms`` terms of queries.
    """
    terms = query_terms(queries).checkpoint()
    total = terms.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(total / block_terms))
    found = None
    for block in range(blocks):
        rows = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if rows or found is None:
            part = _search_block(docs, rows, most)
            found = part if found is None else found.unionAll(part)
    # Each task sends its best documents; they are cut in two steps, so no query gathers them all at once.
    best = lambda *keys: F.row_number().over(Window.partitionBy("item_id", *keys).orderBy(F.desc("score"), F.asc_nulls_first("doc_id")))
    some = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64))).withColumn("rank", best("part")).where(F.col("rank") <= most)
    return some.withColumn("rank", best()).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")
