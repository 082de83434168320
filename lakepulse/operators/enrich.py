"""Silver enrichment: lineage, calendar fields, processing delay and delay bucket."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.times import utc_date, whole_seconds_between
from ..schemas import BRONZE_COLUMNS, ENRICHED_COLUMNS

PIPELINE_VERSION = "v1.0"

# Delay bucket edges in seconds and their labels: below 5, below 30, below 120, else.
DELAY_BUCKETS = (("lt_5s", 5), ("5_30s", 30), ("30_120s", 120))
LAST_DELAY_BUCKET = "gte_120s"


def new_run_id() -> str:
    """One id per job run, stamped on every row the run writes."""
    return str(uuid.uuid4())


def delay_bucket(delay_sec: Column) -> Column:
    """Bucket label of a processing delay.  A negative delay is 'lt_5s'; a null delay
    falls through to 'gte_120s'."""
    label = None
    for name, below in DELAY_BUCKETS:
        label = F.when(delay_sec < below, F.lit(name)) if label is None else label.when(delay_sec < below, F.lit(name))
    return label.otherwise(F.lit(LAST_DELAY_BUCKET))


def enrich_events(
    bronze: DataFrame,
    run_id: str | None = None,
    pipeline_version: str = PIPELINE_VERSION,
    ingest_ts: Column | None = None,
    source_file: Column | None = None,
) -> DataFrame:
    """Add Silver's derived columns to Bronze rows.

    Bronze's ``_ingest_ts`` and ``_source_file`` are kept, so the delay runs from event to
    Bronze arrival and a replay from Bronze reproduces it.  Pass ``ingest_ts`` (for example
    ``current_timestamp()``) and ``source_file`` to restamp them instead."""
    run_id = run_id or new_run_id()
    stamps = {}
    if ingest_ts is not None:
        stamps["_ingest_ts"] = ingest_ts
    if source_file is not None:
        stamps["_source_file"] = source_file
    df = bronze
    if stamps:
        df = df.withColumns(stamps)
    df = df.select(*BRONZE_COLUMNS)
    delay = whole_seconds_between(F.col("event_ts"), F.col("_ingest_ts"))
    return df.withColumns(
        {
            "_run_id": F.lit(run_id),
            "_pipeline_version": F.lit(pipeline_version),
            "event_date": utc_date(F.col("event_ts")),
            "ingest_date": utc_date(F.col("_ingest_ts")),
            "event_hour": F.hour(F.col("event_ts")),
            "processing_delay_sec": delay,
            "delay_bucket": delay_bucket(delay),
        }
    ).select(*ENRICHED_COLUMNS)
