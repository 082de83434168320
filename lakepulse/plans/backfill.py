"""Backfill of days-late re-sent events into a stored Silver layer, and the rebuild of the
Gold date partitions it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import backfill, dedup, enrich, quality, windows
from ..schemas import QUARANTINE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from ..session import use_utc
from ..sources.dated import DatedLayer, is_dated
from ..sources.files import exists
from ..sources.layers import Layout, read_layer, write_partitioned
from .tables import write_and_read

# The events table comes last: its counts tell whether the dates of a run were all rebuilt.
GOLD_BUILDERS = {
    Layout.GOLD_BUCKETS: windows.delay_buckets_per_minute,
    Layout.GOLD_PERCENTILES: windows.latency_percentiles_per_minute,
    Layout.GOLD_METRICS: windows.pipeline_metrics_per_minute,
    Layout.GOLD_EVENTS: windows.events_per_minute,
}


def refuse_stream_sink(spark: SparkSession, path: str) -> None:
    """A folder written by a streaming sink is read through its commit log; files a batch
    job adds there are invisible to readers.  Backfill such layers through their stream
    (or into a batch-managed layout) instead."""
    if exists(spark, f"{path.rstrip('/')}/_spark_metadata"):
        raise RuntimeError(f"{path} is a streaming sink; batch writes there would be invisible to its readers")


def silver_layer(spark: SparkSession, layout: Layout) -> DatedLayer:
    """The layout's Silver, its dates replaced while readers go on."""
    refuse_stream_sink(spark, layout.output(Layout.SILVER))
    return DatedLayer(spark, layout.output(Layout.SILVER), "event_date", SILVER_SCHEMA)


def gold_layer(spark: SparkSession, layout: Layout, name: str) -> DatedLayer:
    """One of the layout's Gold tables, likewise."""
    refuse_stream_sink(spark, layout.output(name))
    schema = GOLD_BUILDERS[name](spark.createDataFrame([], SILVER_SCHEMA)).schema
    return DatedLayer(spark, layout.output(name), "window_date", schema)


def store_layers(spark: SparkSession, layout: Layout, silver: DataFrame) -> None:
    """Writes Silver rows and the four Gold tables computed from them into an empty layout."""
    layer = silver_layer(spark, layout)
    layer.replace(silver.select(*SILVER_COLUMNS))
    for name, build in GOLD_BUILDERS.items():
        gold_layer(spark, layout, name).replace(build(layer.read()))


def _missing_events(spark: SparkSession, silver_path: str, bronze: DataFrame) -> DataFrame:
    """The deduplicated Bronze events whose id the stored Silver lacks, written once below the
    shared root so that the steps of a backfill agree on them."""
    stored = read_layer(spark, silver_path).select(*SILVER_COLUMNS)
    deduped = dedup.dedup_events(quality.valid_events(enrich.enrich_events(bronze)))
    return write_and_read(spark, backfill.missing_rows(stored, deduped), "backfill-events", "event_date")


def append_missing_events(spark: SparkSession, silver_path: str, bronze: DataFrame) -> DataFrame:
    """Insert into the stored Silver the deduplicated Bronze events whose id it lacks.

    Existing files are never rewritten: the new rows are appended, partitioned by their own
    ``event_date``, so only dates receiving rows change.  A rerun finds every id present
    and adds nothing.  Returns the rows that were added."""
    use_utc(spark)
    refuse_stream_sink(spark, silver_path)
    added = _missing_events(spark, silver_path, bronze)
    if is_dated(spark, silver_path):
        DatedLayer(spark, silver_path, "event_date", SILVER_SCHEMA).append(added, clustered=True)
    else:
        write_partitioned(added, silver_path, "event_date", mode="append", clustered=True)
    return added


def rebuild_gold_dates(spark: SparkSession, layout: Layout, changed: DataFrame) -> None:
    """Recompute the four Gold tables for the window dates in ``changed`` only.

    Silver is narrowed to those dates with a semi join on its partition column (so only
    their partitions are scanned).  Each date is replaced once its new rows are written, and a date
    that Silver no longer holds is removed."""
    dates = changed.select(F.col("window_date").alias("event_date")).distinct()
    silver = silver_layer(spark, layout).read().join(dates, "event_date", "left_semi")
    names = [f"window_date={r[0]}" for r in dates.collect()]
    for name, build in GOLD_BUILDERS.items():
        gold_layer(spark, layout, name).replace(build(silver), gone=names)


def backfill_layers(spark: SparkSession, layout: Layout, bronze: DataFrame) -> DataFrame:
    """Merge missing Bronze events into the layout's Silver, rebuild the Gold dates that no
    longer match it, and return the windows this run changed with their old and new counts.

    The dates to rebuild come from comparing Gold with Silver, so a run that stopped after the
    append is completed by the next one, and a run with nothing to add changes nothing."""
    use_utc(spark)
    silver = silver_layer(spark, layout)
    added = _missing_events(spark, silver.path, bronze)
    stored = silver.read().select("event_ts")
    changed = write_and_read(spark, backfill.windows_with(stored, added), "backfill-windows", "window_date")
    silver.append(added, clustered=True)
    rebuild_stale_gold(spark, layout)
    return changed


def rebuild_stale_gold(spark: SparkSession, layout: Layout) -> None:
    """Rebuilds the Gold tables for the dates on which they do not count what Silver holds."""
    gold = gold_layer(spark, layout, Layout.GOLD_EVENTS).read()
    stale = backfill.stale_dates(silver_layer(spark, layout).read(), gold).withColumn("day", F.col("window_date"))
    stale = write_and_read(spark, stale, "backfill-dates", "day")
    if not stale.isEmpty():
        rebuild_gold_dates(spark, layout, stale)


def repair_silver(spark: SparkSession, layout: Layout) -> DataFrame:
    """Removes the copies that a run restarted over an old output wrote, corrects Gold, and
    returns the repaired Silver.

    Copies share their event time and so their ``event_date``; only dates that hold copies are
    rewritten.  Every date is readable at any time, and Gold is compared with Silver afterwards, so a
    stopped repair is completed by the next."""
    use_utc(spark)
    layer = silver_layer(spark, layout)
    stored = layer.read()
    copies = stored.groupBy("event_date", "event_id", "dedup_comp_key").count().where("count > 1")
    affected = stored.join(copies.select("event_date").distinct(), "event_date", "left_semi")
    layer.replace(dedup.one_copy_of_each(affected))
    rebuild_stale_gold(spark, layout)
    return layer.read()


def quarantine_layer(spark: SparkSession, layout: Layout) -> DatedLayer:
    """The layout's quarantine, its dates replaced while readers go on."""
    refuse_stream_sink(spark, layout.output(Layout.QUARANTINE))
    return DatedLayer(spark, layout.output(Layout.QUARANTINE), "ingest_date", QUARANTINE_SCHEMA)


def recover_quarantined(spark: SparkSession, layout: Layout) -> DataFrame:
    """Adds to Silver the sales that were quarantined only for the spelling of their channel, corrects
    Gold for their dates, and returns the rows added: one per event id that Silver lacks.

    Rows that can be recovered then leave the quarantine, as Silver holds their events; all others stay.
    A run that stopped is completed by the next, and a run with nothing to recover changes nothing."""
    use_utc(spark)
    quarantine, silver = quarantine_layer(spark, layout), silver_layer(spark, layout)
    spelled_right = dedup.dedup_events(quality.recoverable_events(quarantine.read()))
    added = write_and_read(spark, backfill.missing_rows(silver.read(), spelled_right), "recovered-events", "event_date")
    silver.append(added, clustered=True)
    rebuild_stale_gold(spark, layout)
    days = quality.recoverable_events(quarantine.read()).select("ingest_date").distinct()
    touched = quarantine.read().join(days, "ingest_date", "left_semi")
    quarantine.replace(touched.where(~quality.is_recoverable()), gone=[f"ingest_date={r[0]}" for r in days.collect()])
    return added
