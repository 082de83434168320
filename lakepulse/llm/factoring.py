"""Removes repeated passages by relative Lempel-Ziv factoring.

The corpus serves as its own reference, indexed in blocks.  A text meets every block that indexes
one of its anchors; a block without any could match no passage of ``WINDOW_WORDS`` words.  There it
is factored greedily: each factor is copied from an earlier indexed place and extended word by word
for as long as both agree.  A factor of ``WINDOW_WORDS`` words or more is a duplicate passage, and as
a greedy factor may end within another repeat, the next one may begin with any window that crosses
its end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .repeats import Held, Runs, dealt, find_runs, grams, in_order, joined, marked_windows, pack, repeated_anchors, verdicts_by_slot
from .textdata import text_bytes, word_hashes

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
MOST_WINDOWS = WINDOW_WORDS - ANCHOR_WORDS + 1
WORD_BYTES = 8
CLEANED = "doc_id long, n_words long, spans array<struct<start: int, end: int>>, kept string"


def _read(part: pa.RecordBatch) -> tuple[Runs, bytes]:
    data, _, lengths = text_bytes(part["text"])
    words, row = word_hashes(data, lengths)
    return find_runs(words, row, WINDOW_WORDS, ANCHOR_WORDS), words.astype("<u8").tobytes()


def index_block(words: np.ndarray, begin: np.ndarray, windows: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """For every word of a reference block, another place where the window beginning there also
    begins, or -1.

    A block holds equal runs once; ``copies`` says in how many places each lies.  With several, its
    other places read the same, so its windows are found where they are."""
    run = np.repeat(np.arange(len(begin)), windows)
    places = begin[run] + np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
    hashes = grams(words.astype(np.uint64), WINDOW_WORDS)[places] if len(places) else np.zeros(0, np.uint64)
    order = np.argsort(hashes, kind="stable")
    places, same = places[order], np.diff(hashes[order]) == 0
    elsewhere = np.full(len(words), -1, np.int64)
    elsewhere[places[:-1][same]] = places[1:][same]
    elsewhere[places[1:][same]] = places[:-1][same]  # an earlier place is preferred
    return np.where(np.repeat(copies > 1, windows + WINDOW_WORDS - 1), np.arange(len(words)), elsewhere)


def factor(words: np.ndarray, ends: np.ndarray, begin: np.ndarray, windows: np.ndarray, elsewhere: np.ndarray) -> np.ndarray:
    """Greedily factors the given runs against their block, all runs side by side.

    ``ends`` holds for every word where its run ends.  A factor ends with its run and with the run
    it is copied from: what is stored behind either belongs to another text.
    Returns a bit per window of each run, set where the window lies within a long factor.
    """
    bits = np.zeros(len(begin), np.uint32)
    reach = np.arange(MOST_WINDOWS + WINDOW_WORDS)
    cursor, active = np.zeros(len(begin), np.int64), np.arange(len(begin))
    while len(active):
        here = begin[active] + cursor[active]
        source = elsewhere[here]
        found = source >= 0
        run, here, source = active[found], here[found], source[found]
        step = np.ones(len(active), np.int64)
        if len(run):
            left = np.minimum(ends[here] - here, ends[source] - source)
            last = len(words) - 1
            agree = (words[np.minimum(here[:, None] + reach, last)] == words[np.minimum(source[:, None] + reach, last)]) & (reach < left[:, None])
            length = np.where(agree.all(axis=1), len(reach), np.argmin(agree, axis=1))
            whole = np.maximum(length - WINDOW_WORDS + 1, 0)  # windows within the factor
            bits[run] |= (((np.uint64(1) << whole.astype(np.uint64)) - np.uint64(1)) << cursor[run].astype(np.uint64)).astype(np.uint32)
            step[found] = np.maximum(whole, 1)
        cursor[active] += step
        active = active[cursor[active] < windows[active]]
    return bits


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Removes every word covered by a passage of 35 words that also begins anywhere else.

    Returns ``doc_id, n_words, spans`` (the maximal removed runs of words) and ``kept``, the other
    words joined by one space.  Words are what stands between ASCII white space, unchanged.  The
    same document counts as elsewhere, and passages are judged on the input, so all copies go.  A
    null text has no words; repeated rows are copies of each other.
    """
    chunked, buckets = dealt(docs)
    marks = repeated_anchors(chunked, buckets, _read, across_documents=False)

    def send(texts: pa.Table, marked: pa.Table) -> pa.Table:
        held = Held(joined(marked["keys"], np.uint64), buckets, _read, WINDOW_WORDS, WORD_BYTES)
        for part in in_order(texts) if marked.num_rows else []:
            held.add(part)
        names = sorted(held.slots)
        return pa.table({
            "bucket": pa.array(names, pa.int32()),
            "chunk": pa.array([texts["chunk"][0].as_py()] * len(names) if names else [], pa.int32()),
            "keys": pack([held.keys[b] for b in names], np.uint64), "times": pack([held.times[b] for b in names], np.int64),
            "sizes": pack([[len(r) // WORD_BYTES for r in held.slots[b]] for b in names], np.uint8),
            "runs": pa.array([b"".join(held.slots[b]) for b in names], pa.binary()),
        })

    def judge(sent: pa.Table) -> pa.Table:
        times, size = joined(sent["times"], np.int64), joined(sent["sizes"], np.uint8).astype(np.int64)
        text = b"".join(sent["runs"].to_pylist())
        ends = np.cumsum(size)
        slots: dict[bytes, int] = {}
        cut = zip(((ends - size) * WORD_BYTES).tolist(), (ends * WORD_BYTES).tolist())
        same = np.array([slots.setdefault(text[a:z], len(slots)) for a, z in cut], np.int64)
        total = np.bincount(same, times)
        words = np.frombuffer(b"".join(slots), "<u8")
        sizes = size[np.unique(same, return_index=True)[1]]
        begin, windows = np.cumsum(sizes) - sizes, sizes - WINDOW_WORDS + 1
        elsewhere = index_block(words, begin, windows, total)
        bits = factor(words, np.repeat(begin + sizes, sizes), begin, windows, elsewhere)
        cuts = np.cumsum([len(k.as_buffer()) // 8 for k in sent["keys"]])[:-1]
        return pa.table({
            "bucket": sent["bucket"], "chunk": sent["chunk"], "keys": sent["keys"],
            "repeated": pa.array([v.tobytes() for v in np.split(bits[same], cuts)], pa.binary()),
        })

    def clean(texts: pa.Table, verdicts: pa.Table) -> pa.Table:
        held = Held(np.unique(joined(verdicts["keys"], np.uint64)), buckets, _read, WINDOW_WORDS, WORD_BYTES)
        bases, repeated = verdicts_by_slot(verdicts, buckets)
        return pa.Table.from_batches([_cleaned(part, held, bases, repeated) for part in in_order(texts)])

    sent = chunked.groupBy("chunk").cogroup(marks.groupBy("chunk")).applyInArrow(send, "bucket int, chunk int, keys binary, times binary, sizes binary, runs binary")
    verdicts = sent.groupBy("bucket").applyInArrow(judge, "bucket int, chunk int, keys binary, repeated binary")
    return chunked.groupBy("chunk").cogroup(verdicts.groupBy("chunk")).applyInArrow(clean, CLEANED)


def _cleaned(part: pa.RecordBatch, held: Held, bases: np.ndarray, repeated: np.ndarray) -> pa.RecordBatch:
    begin, windows, bucket, slot, _ = held.add(part)
    hits = marked_windows(begin, windows, repeated[bases[bucket] + slot] if len(begin) else np.zeros(0, np.uint32))
    texts = [t.split() for t in part["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()]
    ends = np.cumsum([0, *map(len, texts)])
    change = np.zeros(ends[-1] + 1, np.int32)
    np.add.at(change, hits, 1)
    np.add.at(change, hits + WINDOW_WORDS, -1)
    gone = np.cumsum(change[:-1]) > 0
    kept, spans = [], []
    for words, a, z in zip(texts, ends[:-1], ends[1:]):
        edges = np.flatnonzero(np.diff(np.r_[False, gone[a:z], False])).tolist()
        spans.append([{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2])])
        for s, e in reversed(spans[-1] and list(zip(edges[::2], edges[1::2]))):
            del words[s:e]
        kept.append(b" ".join(words).decode())
    return pa.RecordBatch.from_arrays(
        [part["doc_id"], pa.array(np.diff(ends)), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(kept, pa.string())],
        names=["doc_id", "n_words", "spans", "kept"],
    )
