"""Finds the parts of a corpus in which windows of tokens may repeat.

Both substring operators compare every window of n consecutive tokens with every other.  Shuffling
all windows would cost many times the corpus, so windows travel in runs: each window is filed under
its least short gram of tokens (its anchor), which equal windows share, and neighbouring windows
with one anchor form a run.  Anchors that occur once in the corpus hold no repeated window and are
dropped before any text moves.

Documents are dealt into chunks and anchors into buckets.  A chunk sends each bucket what it holds
once, however many of its documents share it, and hears back from it the same way; no document,
passage or group of copies gathers in one task.  Chunks and buckets are as many as a multiple of
``spark.sql.shuffle.partitions``, so their size is set by the usual sizing of that number.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textdata import mix, slices

BLOCK = 1 << 18
PLACE_BITS = 20
KEY_BITS = 31
CHUNKS_PER_PARTITION = 2


@dataclass
class Runs:
    """Runs of windows: where each begins, its number of windows, its anchor and its text's row."""

    begin: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    row: np.ndarray


# Reads the runs of a batch of texts, and its tokens as bytes from which runs can be sliced.
Reader = Callable[[pa.RecordBatch], tuple[Runs, bytes]]


def grams(tokens: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive tokens, built from hashes of doubling length."""
    done, length, out = tokens, 1, None
    taken, factor = 0, np.uint64(0x9E3779B97F4A7C15)
    while True:
        if size & length:
            out = done if out is None else out[: len(done) - taken] * factor + done[taken:]
            taken += length
        if taken == size:
            return mix(out)
        with np.errstate(over="ignore"):
            done = done[:-length] * factor + done[length:]
            factor = factor * factor + np.uint64(2)
        length *= 2


def find_runs(tokens: np.ndarray, row: np.ndarray, window: int, gram: int) -> Runs:
    """Cuts the windows of all texts into runs; ``row`` is the number of each token's text."""
    found = []
    for at in range(0, max(0, len(tokens) - window + 1), BLOCK):
        part = tokens[at: at + BLOCK + window - 1]
        least = grams(part, gram) >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(len(part) - gram + 1, dtype=np.uint64)
        reach, width = 1, window - gram + 1
        while reach < width:  # the least gram within each window, the leftmost of equals
            step = min(reach, width - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        owner = row[at: at + len(least)]
        whole = owner == row[at + window - 1: at + window - 1 + len(least)]
        first = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | (whole[1:] != whole[:-1])])
        sizes = np.diff(np.append(first, len(least)))
        kept = whole[first]
        found.append((at + first[kept], sizes[kept], least[first][kept] >> np.uint64(PLACE_BITS), owner[first][kept]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
    return Runs(columns[0], columns[1], columns[2].astype(np.uint64), columns[3])


def keys(anchors: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each anchor in the upper bits, and its number within the bucket in the lower."""
    buckets = np.uint64(buckets)
    return anchors % buckets << np.uint64(KEY_BITS) | anchors // buckets & np.uint64((1 << KEY_BITS) - 1)


def dealt(docs: DataFrame) -> tuple[DataFrame, int]:
    """``chunk, doc_id, text``, and the number of buckets."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * CHUNKS_PER_PARTITION
    return docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int").alias("chunk"), F.col("doc_id").cast("long"), "text"), buckets


def in_order(docs: pa.Table) -> list[pa.RecordBatch]:
    """A chunk's documents by ascending id, the same in every stage; null ids come first."""
    texts = docs.set_column(docs.column_names.index("text"), "text", docs["text"].cast(pa.large_string()))
    order = pc.sort_indices(texts, [("doc_id", "ascending"), ("text", "ascending")], null_placement="at_start")
    return list(slices(texts.take(order).combine_chunks().to_batches(), most_rows=1 << 16))


def repeated_anchors(chunked: DataFrame, buckets: int, read: Reader, across_documents: bool) -> DataFrame:
    """``chunk, keys``: the keys of each chunk's anchors that occur again anywhere.

    With ``across_documents``, occurrences in one document count once.
    """

    def note(docs: pa.Table) -> pa.Table:
        chunk, texts, anchors = docs["chunk"][0].as_py(), 0, []
        for part in in_order(docs):
            runs = read(part)[0]
            found = keys(runs.anchor, buckets)
            if across_documents:
                found = np.unique(np.column_stack([found, runs.row.astype(np.uint64)]), axis=0)[:, 0] if part.num_rows > 1 else np.unique(found)
            anchors.append(found)
            texts += part.num_rows
        found, times = np.unique(np.concatenate(anchors), return_counts=True)
        marked = (found & np.uint64((1 << KEY_BITS) - 1)).astype(np.uint32) << np.uint32(1) | (times > 1)
        bucket, first = np.unique(found >> np.uint64(KEY_BITS), return_index=True)
        parts = np.split(marked.astype("<u4"), first[1:]) if len(first) else []
        return pa.table({"bucket": pa.array(bucket.astype(np.int32)), "chunk": pa.array([chunk] * len(bucket), pa.int32()), "seen": pa.array([p.tobytes() for p in parts], pa.binary())})

    def compare(noted: pa.Table) -> pa.Table:
        seen = [np.frombuffer(s.as_buffer(), "<u4") for s in noted["seen"]]
        every = np.concatenate(seen)
        found, times = np.unique(every >> 1, return_counts=True)
        again = np.union1d(found[times > 1], every[every & 1 == 1] >> 1)
        bucket = np.uint64(noted["bucket"][0].as_py()) << np.uint64(KEY_BITS)
        kept = [bucket | (s >> 1)[np.isin(s >> 1, again, assume_unique=True)].astype(np.uint64) for s in seen]
        return pa.table({"chunk": noted["chunk"], "keys": pa.array([k.tobytes() for k in kept], pa.binary())})

    noted = chunked.groupBy("chunk").applyInArrow(note, "bucket int, chunk int, seen binary")
    return noted.groupBy("bucket").applyInArrow(compare, "chunk int, keys binary")


def joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    """The numbers of all binary values, one after another."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def pack(values: list, kind: type) -> pa.Array:
    """Each list of numbers as one binary value."""
    return pa.array([np.array(v, kind).tobytes() for v in values], pa.binary())


class Held:
    """The distinct runs of a chunk under repeated anchors, by bucket, in the order first seen.

    ``docs`` and ``times`` hold the first document and the number of places of each run.  Filing
    the same chunk under the same anchors again gives the same slots, so buckets can answer by slot.
    """

    def __init__(self, known: np.ndarray, buckets: int, read: Reader, window: int, width: int = 1):
        self.known, self.buckets, self.read, self.window, self.width = np.sort(known), buckets, read, window, width
        self.slots: dict[int, dict[bytes, int]] = {}
        self.docs: dict[int, list[int]] = {}
        self.times: dict[int, list[int]] = {}
        self.keys: dict[int, list[int]] = {}

    def add(self, part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Files the runs of a part; returns begin, windows, bucket, slot and whether each run lies
        in the first document that holds it."""
        runs, tokens = self.read(part)
        key = keys(runs.anchor, self.buckets)
        at = np.searchsorted(self.known, key)
        kept = np.flatnonzero(self.known[np.minimum(at, len(self.known) - 1)] == key) if len(self.known) else np.zeros(0, np.int64)
        begin, windows = runs.begin[kept], runs.windows[kept]
        ids = np.array([-(1 << 63) if d is None else d for d in part["doc_id"].to_pylist()], np.int64)[runs.row[kept]]
        bucket = (key[kept] >> np.uint64(KEY_BITS)).astype(np.int64)
        slot, first = np.empty(len(kept), np.int64), np.empty(len(kept), bool)
        ends = (begin + windows + self.window - 1) * self.width
        for i, (b, a, z, d, k) in enumerate(zip(bucket.tolist(), (begin * self.width).tolist(), ends.tolist(), ids.tolist(), key[kept].tolist())):
            held = self.slots.setdefault(b, {})
            run = tokens[a:z]
            s = held.get(run)
            if s is None:
                s = held[run] = len(held)
                self.docs.setdefault(b, []).append(d)
                self.times.setdefault(b, []).append(0)
                self.keys.setdefault(b, []).append(k)
            self.times[b][s] += 1
            slot[i], first[i] = s, self.docs[b][s] == d
        return begin, windows, bucket, slot, first


def verdicts_by_slot(verdicts: pa.Table, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets' answers in one array, and where each bucket's begin."""
    answers = [np.frombuffer(r, np.uint32) for r in verdicts["repeated"].to_pylist()]
    names = verdicts["bucket"].to_numpy()
    bases = np.zeros(buckets, np.int64)
    bases[names] = np.cumsum([0, *map(len, answers)])[:-1]
    return bases, np.concatenate([*answers, np.zeros(0, np.uint32)])


def marked_windows(begin: np.ndarray, windows: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Where the windows begin whose bit is set in their run."""
    place = np.arange(32, dtype=np.uint32)
    run, at = np.nonzero((bits[:, None] >> place & 1).astype(bool) & (place < windows[:, None]))
    return begin[run] + at
