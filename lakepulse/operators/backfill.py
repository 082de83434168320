"""Backfill of late re-sent events into Silver, and the Gold windows it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import minute_window
from ..schemas import SILVER_COLUMNS


def missing_rows(silver: DataFrame, deduped: DataFrame) -> DataFrame:
    """Deduplicated events whose ``event_id`` (compared exactly) Silver lacks: an anti join
    on the id.  Silver's ids are made distinct first (an aggregate that collapses a hot id
    within each task), and the join reuses that partitioning by ``event_id``."""
    ids = silver.select("event_id").where(F.col("event_id").isNotNull()).distinct()
    return deduped.join(ids, "event_id", "left_anti").select(*SILVER_COLUMNS)


def merged_silver(silver: DataFrame, deduped: DataFrame) -> DataFrame:
    """Silver after the merge: every stored row unchanged plus the missing events."""
    return silver.select(*SILVER_COLUMNS).unionByName(missing_rows(silver, deduped))


def changed_windows(before: DataFrame, after: DataFrame) -> DataFrame:
    """One-minute windows whose row count differs between two versions of Silver, with
    both counts and the window date whose Gold partitions need a rebuild."""
    joined = _per_minute(before, "old_count").join(_per_minute(after, "new_count"), "window_start", "full_outer")
    return (
        joined.fillna(0, ["old_count", "new_count"])
        .where(F.col("old_count") != F.col("new_count"))
        .withColumn("window_date", F.to_date("window_start"))
    )


def backfill_windows(silver: DataFrame, deduped: DataFrame) -> DataFrame:
    """Windows whose Gold counts change when the missing events are merged into Silver.
    Agrees with :func:`changed_windows` on (Silver, merged Silver)."""
    return windows_with(silver, missing_rows(silver, deduped))


def _per_minute(df: DataFrame, name: str) -> DataFrame:
    agg = df.groupBy(minute_window(F.col("event_ts")).alias("window")).agg(F.count(F.lit(1)).alias(name))
    return agg.select(F.col("window.start").alias("window_start"), name)


def windows_with(silver: DataFrame, added: DataFrame) -> DataFrame:
    """The windows of rows about to be added to Silver, with old and new counts: the stored
    counts are joined instead of recounting the merged table."""
    return (
        _per_minute(added, "added").join(_per_minute(silver, "old_count"), "window_start", "left")
        .fillna(0, ["old_count"])
        .select(
            "window_start",
            "old_count",
            (F.col("old_count") + F.col("added")).alias("new_count"),
            F.to_date("window_start").alias("window_date"),
        )
    )


def stale_dates(silver: DataFrame, gold_events: DataFrame) -> DataFrame:
    """Window dates on which a Gold events table does not count what Silver holds."""
    counted = gold_events.groupBy("window_start").agg(F.sum("events_count").alias("counted"))
    both = _per_minute(silver, "stored").join(counted, "window_start", "full_outer")
    return both.where(~F.col("stored").eqNullSafe(F.col("counted"))).select(F.to_date("window_start").alias("window_date")).distinct()
