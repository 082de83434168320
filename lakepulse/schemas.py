"""Schemas of the stored layers.

Types follow the layer layouts: timestamps are UTC ``TimestampType`` (not NTZ), money is a
double, delays and counts are longs.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven fields a point-of-sale gateway sends, in the order they are declared.
RAW_FIELDS = ("event_id", "event_ts", "store_id", "sku", "qty", "price", "channel")

RAW_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_ts", T.StringType()),
        T.StructField("store_id", T.IntegerType()),
        T.StructField("sku", T.StringType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("channel", T.StringType()),
    ]
)

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("store_id", T.IntegerType()),
        T.StructField("sku", T.StringType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("channel", T.StringType()),
        T.StructField("_ingest_ts", T.TimestampType()),
        T.StructField("_source_file", T.StringType()),
    ]
)
# Fields that gateways have begun to send, and Bronze with them.
NEW_FIELDS = T.StructType(
    [
        T.StructField("promo_code", T.StringType()),
        T.StructField("device", T.StructType([T.StructField("os", T.StringType()), T.StructField("build", T.IntegerType())])),
    ]
)
WIDE_BRONZE_SCHEMA = T.StructType(BRONZE_SCHEMA.fields + NEW_FIELDS.fields)
BRONZE_COLUMNS = tuple(f.name for f in BRONZE_SCHEMA.fields)

# Columns the Silver job derives, after the nine Bronze columns.
ENRICHED_EXTRA = T.StructType(
    [
        T.StructField("_run_id", T.StringType()),
        T.StructField("_pipeline_version", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("ingest_date", T.DateType()),
        T.StructField("event_hour", T.IntegerType()),
        T.StructField("processing_delay_sec", T.LongType()),
        T.StructField("delay_bucket", T.StringType()),
    ]
)
ENRICHED_SCHEMA = T.StructType(BRONZE_SCHEMA.fields + ENRICHED_EXTRA.fields)
ENRICHED_COLUMNS = tuple(f.name for f in ENRICHED_SCHEMA.fields)

# The 17-column Silver layout: enriched columns plus the content fingerprint.
SILVER_SCHEMA = T.StructType(ENRICHED_SCHEMA.fields + [T.StructField("dedup_comp_key", T.StringType())])
SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)

# Quarantine rows: enriched columns plus the failed rules.
QUARANTINE_SCHEMA = T.StructType(
    ENRICHED_SCHEMA.fields + [T.StructField("reject_reasons", T.ArrayType(T.StringType()))]
)
QUARANTINE_COLUMNS = tuple(f.name for f in QUARANTINE_SCHEMA.fields)

WINDOW_COLUMNS = ("window_start", "window_end")

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("events_valid_count", T.LongType()),
        T.StructField("avg_processing_delay_sec", T.DoubleType()),
        T.StructField("p95_processing_delay_sec", T.LongType()),
        T.StructField("latest_event_ts_seen", T.TimestampType()),
        T.StructField("computed_at", T.TimestampType()),
        T.StructField("window_date", T.DateType()),
    ]
)
METRICS_COLUMNS = tuple(f.name for f in METRICS_SCHEMA.fields)
# The KPI columns of a metrics row: everything but the partition column.
KPI_COLUMNS = METRICS_COLUMNS[:-1]

EVENTS_PER_MINUTE_COLUMNS = ("window_start", "window_end", "events_count", "window_date")
DELAY_BUCKETS_COLUMNS = ("window_start", "window_end", "delay_bucket", "events_count", "window_date")
LATENCY_PERCENTILES_COLUMNS = (
    "window_start",
    "window_end",
    "p50_delay_sec",
    "p90_delay_sec",
    "p99_delay_sec",
    "window_date",
)


def sql_type_names(schema: T.StructType) -> list[tuple[str, str]]:
    """(name, SQL type name) pairs of a schema, e.g. ('qty', 'int')."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]
