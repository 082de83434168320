"""Removes repeated byte strings with a depth-limited radix sort of suffixes.

Two windows of ``WINDOW_BYTES`` bytes are equal exactly if their suffixes agree to that depth, so
suffixes are ordered no further.  The sort goes from the most significant digit (eight bytes) to the
last; after each pass a suffix that stands alone leaves, and the groups that remain at the end are
the repeated windows.  The bucket of a window's anchor takes the place of the first pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .repeats import Held, Runs, dealt, find_runs, in_order, joined, marked_windows, pack, repeated_anchors, verdicts_by_slot
from .textdata import mix, text_bytes

WINDOW_BYTES = 50
ANCHOR_BYTES = 20
DIGIT_BYTES = 8
IN_SEVERAL = 1 << 7  # added to the size of a run that several documents of its chunk hold
WHOLE_RUN = np.uint32(1 << 31)  # set where the sort found every window of a run repeated
LETTERS = mix(np.arange(1, 257, dtype=np.uint64))
CLEANED = "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"


def sort_suffixes(data: np.ndarray, suffixes: np.ndarray, group: np.ndarray, copied: np.ndarray, depth: int = WINDOW_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Positions (as indices into ``suffixes``) that share ``depth`` bytes with another of their
    starting group, and the number of the final group each is in.

    Strings that several documents hold are stored once, and ``copied`` marks their suffixes: one that
    stands alone is a final group of its copies, which agree to any depth."""
    settled = []
    left = np.arange(len(suffixes))
    offsets = [*range(0, depth - DIGIT_BYTES, DIGIT_BYTES), depth - DIGIT_BYTES]
    padded = np.append(data, np.zeros(DIGIT_BYTES, np.uint8))
    digits = np.lib.stride_tricks.sliding_window_view(padded, DIGIT_BYTES)
    for offset in offsets:
        digit = np.ascontiguousarray(digits[suffixes[left] + offset]).view(">u8").ravel().astype(np.uint64)
        order = np.lexsort((digit, group))
        left, group, digit = left[order], group[order], digit[order]
        new = np.ones(len(left) + 1, bool)
        new[1:-1] = (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])
        group = np.cumsum(new[:-1])
        alone = new[:-1] & new[1:]
        settled.append(left[alone & copied[left]])
        left, group = left[~alone], group[~alone]
    done = np.concatenate(settled)
    return np.concatenate([left, done]), np.concatenate([group, -1 - np.arange(len(done))])


def _read(part: pa.RecordBatch) -> tuple[Runs, bytes]:
    data, _, lengths = text_bytes(part["text"])
    return find_runs(LETTERS[data], np.repeat(np.arange(part.num_rows), lengths), WINDOW_BYTES, ANCHOR_BYTES), data.tobytes()


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Removes every byte covered by a 50-byte string that also starts in a smaller ``doc_id``.

    Returns ``doc_id, n_bytes, spans`` (the maximal removed runs) and ``kept``, the other bytes in
    order; these need not be valid UTF-8, since a string may end within a character.  Strings are
    judged on the input.  A null text is empty.  Rows of one id count as one document, and null ids
    as the smallest.
    """
    chunked, buckets = dealt(docs)
    marks = repeated_anchors(chunked, buckets, _read, across_documents=True)

    def send(texts: pa.Table, marked: pa.Table) -> pa.Table:
        held = Held(joined(marked["keys"], np.uint64), buckets, _read, WINDOW_BYTES)
        several: dict[int, set[int]] = {}
        for part in in_order(texts) if marked.num_rows else []:
            _, _, bucket, slot, first = held.add(part)
            for b, s in zip(bucket[~first].tolist(), slot[~first].tolist()):
                several.setdefault(b, set()).add(s)
        names = sorted(held.slots)
        sizes = [np.array(list(map(len, held.slots[b])), np.uint8) for b in names]
        for b, size in zip(names, sizes):
            size[list(several.get(b, ()))] |= IN_SEVERAL
        return pa.table({
            "bucket": pa.array(names, pa.int32()),
            "chunk": pa.array([texts["chunk"][0].as_py()] * len(names) if names else [], pa.int32()),
            "keys": pack([held.keys[b] for b in names], np.uint64), "docs": pack([held.docs[b] for b in names], np.int64),
            "sizes": pack(sizes, np.uint8),
            "runs": pa.array([b"".join(held.slots[b]) for b in names], pa.binary()),
        })

    def judge(sent: pa.Table) -> pa.Table:
        key, doc, size = joined(sent["keys"], np.uint64), joined(sent["docs"], np.int64), joined(sent["sizes"], np.uint8).astype(np.int64)
        several, size = size >= IN_SEVERAL, size % IN_SEVERAL
        text = b"".join(sent["runs"].to_pylist())
        ends = np.cumsum(size)
        # Equal runs of several chunks are sorted once, for the least of their documents.
        slots: dict[bytes, int] = {}
        same = np.array([slots.setdefault(text[a:z], len(slots)) for a, z in zip((ends - size).tolist(), ends.tolist())], np.int64)
        least = np.full(len(slots), np.iinfo(np.int64).max)
        np.minimum.at(least, same, doc)
        one = np.unique(same, return_index=True)[1]
        windows = size[one] - WINDOW_BYTES + 1
        owner = np.repeat(np.arange(len(one)), windows)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        copied = np.bincount(same, 1 + several) > 1
        # A run under an anchor of its own and in one document has nothing to compare; all others are sorted.
        _, group, runs = np.unique(key[one], return_inverse=True, return_counts=True)
        sought = np.flatnonzero(((runs > 1)[group] | copied)[owner])
        run = owner[sought]
        left, final = sort_suffixes(np.frombuffer(text, np.uint8), (ends - size)[one][run] + place[sought], group[run], copied[run])
        table = np.full((len(one), WINDOW_BYTES - ANCHOR_BYTES + 1), np.iinfo(np.int64).max)
        if len(left):
            starts = np.flatnonzero(np.r_[True, final[1:] != final[:-1]])
            smallest = np.minimum.reduceat(least[run[left]], starts)
            table[run[left], place[sought[left]]] = np.repeat(smallest, np.diff(np.append(starts, len(final))))
        whole = np.where(np.bincount(run[left], minlength=len(one)) == windows, WHOLE_RUN, np.uint32(0))
        bits = np.uint32(1) << np.arange(table.shape[1], dtype=np.uint32)
        verdict = np.concatenate([((table[same[i: i + 65536]] < doc[i: i + 65536, None]) * bits).sum(axis=1, dtype=np.uint32) for i in range(0, len(same), 65536)])
        verdict |= whole[same]
        cuts = np.cumsum([len(k.as_buffer()) // 8 for k in sent["keys"]])[:-1]
        return pa.table({
            "bucket": sent["bucket"], "chunk": sent["chunk"], "keys": sent["keys"],
            "repeated": pa.array([v.tobytes() for v in np.split(verdict, cuts)], pa.binary()),
        })

    def clean(texts: pa.Table, verdicts: pa.Table) -> pa.Table:
        held = Held(np.unique(joined(verdicts["keys"], np.uint64)), buckets, _read, WINDOW_BYTES)
        bases, repeated = verdicts_by_slot(verdicts, buckets)
        return pa.Table.from_batches([_cleaned(part, held, bases, repeated) for part in in_order(texts)])

    sent = chunked.groupBy("chunk").cogroup(marks.groupBy("chunk")).applyInArrow(send, "bucket int, chunk int, keys binary, docs binary, sizes binary, runs binary")
    verdicts = sent.groupBy("bucket").applyInArrow(judge, "bucket int, chunk int, keys binary, repeated binary")
    return chunked.groupBy("chunk").cogroup(verdicts.groupBy("chunk")).applyInArrow(clean, CLEANED)


def _cleaned(part: pa.RecordBatch, held: Held, bases: np.ndarray, repeated: np.ndarray) -> pa.RecordBatch:
    data, _, lengths = text_bytes(part["text"])
    change = np.zeros(len(data) + 1, np.int32)
    begin, windows, bucket, slot, first = held.add(part)
    # The bucket answers for the first document of the chunk that holds a run.  Later ones repeat each of
    # its windows that the sort found in several documents, which is all of them.
    bits = repeated[bases[bucket] + slot] if len(begin) else np.zeros(0, np.uint32)
    bits = np.where(first | (bits < WHOLE_RUN), bits * first, np.uint32((1 << 32) - 1))
    hits = marked_windows(begin, windows, bits)
    np.add.at(change, hits, 1)
    np.add.at(change, hits + WINDOW_BYTES, -1)
    gone = np.cumsum(change[:-1]) > 0
    row = np.repeat(np.arange(part.num_rows), lengths)
    offset = np.cumsum(lengths) - lengths
    opens = np.flatnonzero(gone & np.r_[True, ~gone[:-1] | (row[1:] != row[:-1])]) if len(data) else np.zeros(0, np.int64)
    closes = np.flatnonzero(gone & np.r_[~gone[1:] | (row[1:] != row[:-1]), True]) + 1 if len(data) else opens
    owner = row[opens]
    spans = pa.StructArray.from_arrays([pa.array((x - offset[owner]).astype(np.int32)) for x in (opens, closes)], ["start", "end"])
    upto = lambda counts: pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
    kept = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, upto(np.bincount(row[~gone], minlength=part.num_rows)).buffers()[1], pa.py_buffer(data[~gone].tobytes())])
    return pa.RecordBatch.from_arrays(
        [part["doc_id"], pa.array(lengths), pa.ListArray.from_arrays(upto(np.bincount(owner, minlength=part.num_rows)), spans), kept],
        names=["doc_id", "n_bytes", "spans", "kept"],
    )
