"""Deduplication of events: batch (keep the earliest arrival) and streaming (state bounded
by an event-time watermark, or unbounded, remembering every id)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.fingerprint import content_fingerprint
from ..schemas import SILVER_COLUMNS

SILVER_DEDUP_WATERMARK = "10 minutes"
FEW_REPEATS = 8


def with_fingerprint(df: DataFrame) -> DataFrame:
    """Add ``dedup_comp_key``, the content fingerprint."""
    return df.withColumn("dedup_comp_key", content_fingerprint())


def id_or_content_key() -> Column:
    """Identity of an event: its id, or its content fingerprint when the id is missing."""
    return F.coalesce(F.col("event_id"), F.col("dedup_comp_key"))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row that is smallest in ``order`` (then in the remaining
    columns, so the pick is deterministic).

    Implemented as ``min`` over a struct, an aggregate: each task reduces its own rows
    before the shuffle, so a key holding a third of all rows costs one small partial row
    per task, not one task sorting them all."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in (*order, *rest)])
    return (
        df.groupBy(*keys)
        .agg(F.min(packed).alias("_first"))
        .select(*[F.col(k) for k in keys], *[F.col(f"_first.{c}").alias(c) for c in (*order, *rest)])
        .select(*df.columns)
    )


def dedup_events(valid: DataFrame) -> DataFrame:
    """Batch dedup by ``event_id``: the earliest ``_ingest_ts`` wins, ties to the smaller
    fingerprint, then the smaller ``_source_file``.  Replay-safe and idempotent."""
    fp = valid if "dedup_comp_key" in valid.columns else with_fingerprint(valid)
    return keep_first(fp.select(*SILVER_COLUMNS), ["event_id"], ["_ingest_ts", "dedup_comp_key", "_source_file"])


def dedup_by_content(valid: DataFrame) -> DataFrame:
    """Batch dedup by content fingerprint alone: the earliest ``_ingest_ts`` wins, ties to the
    smaller ``event_id``, then the smaller ``_source_file``."""
    fp = valid if "dedup_comp_key" in valid.columns else with_fingerprint(valid)
    return keep_first(fp.select(*SILVER_COLUMNS), ["dedup_comp_key"], ["_ingest_ts", "event_id", "_source_file"])


def one_copy_of_each(silver: DataFrame) -> DataFrame:
    """Stored Silver rows without the copies that a repeated run wrote: of the rows equal in
    ``event_id`` and fingerprint, the earliest ``_ingest_ts`` stays, unchanged."""
    return keep_first(silver.select(*SILVER_COLUMNS), ["event_id", "dedup_comp_key"], ["_ingest_ts", "_source_file", "_run_id"])


def dedup_id_or_content(candidates: DataFrame) -> DataFrame:
    """Batch dedup on the composite identity: ``event_id``, else the fingerprint."""
    fp = candidates if "dedup_comp_key" in candidates.columns else with_fingerprint(candidates)
    keyed = fp.select(*SILVER_COLUMNS).withColumn("dedup_id", id_or_content_key())
    return keep_first(keyed, ["dedup_id"], ["_ingest_ts", "dedup_comp_key", "_source_file"])


def without_hot_repeats(stream: DataFrame, key: str = "event_id") -> DataFrame:
    """Drops the repeats of a hot key where they are read, before a streaming dedup gathers them.

    A stream has no partial step, so all rows of an id that a broken gateway sends over and over would
    reach one task.  Here every task keeps one row of a key that fills more than ``FEW_REPEATS`` rows of an
    Arrow batch, the one with the latest event time: if any of them is not late, it is not.  Events that
    were just sent twice pass, so the dedup's own counts of repeated and late rows hold for them."""

    def reduce(batches):
        for batch in batches:
            codes = batch[key].dictionary_encode("encode").indices.to_numpy(zero_copy_only=False)
            times = batch["event_ts"].cast("int64").fill_null(np.iinfo(np.int64).min + 1).to_numpy()
            order = np.lexsort((-times, codes))
            hot = np.bincount(codes) > FEW_REPEATS
            first = (np.diff(codes[order], prepend=-1) != 0) | ~hot[codes[order]]
            yield batch if first.all() else batch.take(np.sort(order[first]))

    return stream.mapInArrow(reduce, stream.schema)


def dedup_stream(
    stream: DataFrame,
    key: str = "event_id",
    watermark: str = SILVER_DEDUP_WATERMARK,
    bounded: bool = True,
    presplit_buckets: int = 0,
) -> DataFrame:
    """Streaming dedup on ``key`` under an event-time watermark on ``event_ts``.  The repeats
    of a hot key are dropped before the shuffle.

    ``bounded=True`` keeps each key's state only until the watermark passes its event time
    plus the delay (``dropDuplicatesWithinWatermark``), so state stays proportional to the
    watermark span.  ``bounded=False`` remembers every key forever (``dropDuplicates``
    on a key without the event time); its state grows without limit.

    What is left of a key goes to one task per micro-batch.  Where even that is too much, set
    ``presplit_buckets``: rows first pass a dedup on
    (key, row-hash bucket), which spreads the key over that many tasks and collapses exact
    repeats, so at most one row per bucket reaches the dedup on the key.  This costs a
    second shuffle and state store.  It is exact for ``bounded=False``; with bounded state
    the first stage may still remember a bucket after the key's own entry expired, so a
    copy arriving more than the watermark delay after the kept row can be dropped where the
    single-stage dedup would keep it again."""
    marked = without_hot_repeats(stream, key).withWatermark("event_ts", watermark)
    if presplit_buckets > 0:
        # First drop repeats within (key, hash of the whole row modulo the buckets): a hot
        # key is spread over that many tasks, exact repeats collapse there, and at most one
        # row per bucket of a key reaches the final dedup on the key alone.
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in stream.columns]), F.lit(presplit_buckets))
        salted = marked.withColumn("_bucket", salt)
        first = salted.dropDuplicatesWithinWatermark([key, "_bucket"]) if bounded else salted.dropDuplicates([key, "_bucket"])
        marked = first.drop("_bucket")
    if bounded:
        return marked.dropDuplicatesWithinWatermark([key])
    return marked.dropDuplicates([key])
