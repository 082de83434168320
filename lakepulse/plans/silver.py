"""Silver-side jobs in batch: enrichment, validation, quarantine, fingerprints, dedup,
duplicate and lateness reports, conservation and date slices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import backfill, checks, dedup, enrich, lateness, quality, serving
from ..schemas import SILVER_COLUMNS
from .tables import TableSource, Tables, write_and_read

# Expected-result SQL (DuckDB).  The valid rows of Bronze by the nine rules; NaN passes price > 0.
VALID_BRONZE_CTE = """
valid AS (
  SELECT * FROM bronze_events
  WHERE event_id IS NOT NULL AND event_ts IS NOT NULL AND store_id IS NOT NULL AND sku IS NOT NULL
    AND qty IS NOT NULL AND price IS NOT NULL AND qty > 0 AND (price > 0 OR isnan(price))
    AND channel IN ('web', 'mobile', 'store')
)"""

DUPLICATE_REPORT_SQL = """
SELECT event_id, count(*) AS copies,
       count(DISTINCT (event_ts, store_id, sku, qty, price, channel)) AS payloads,
       count(DISTINCT _source_file) AS files, min(_ingest_ts) AS first_ingest, max(_ingest_ts) AS last_ingest
FROM bronze_events WHERE event_id IS NOT NULL
GROUP BY event_id HAVING count(*) >= 2
"""

_ROUNDS_CTE = f"""
{VALID_BRONZE_CTE},
hours AS (
  SELECT date_trunc('hour', _ingest_ts) AS round_start, count(*) AS n, max(event_ts) AS round_max
  FROM valid GROUP BY 1
),
rounds AS (
  SELECT round_start, n,
         lag(m, 2) OVER (ORDER BY round_start) AS m_prev2
  FROM (SELECT *, max(round_max) OVER (ORDER BY round_start ROWS UNBOUNDED PRECEDING) AS m FROM hours) h
),
marked AS (
  SELECT v.event_ts, r.round_start, r.m_prev2 FROM valid v JOIN rounds r ON date_trunc('hour', v._ingest_ts) = r.round_start
)"""

LATE_ARRIVALS_SQL = f"""
WITH {_ROUNDS_CTE}
SELECT round_start, count(*) AS "rows",
       count(*) FILTER (WHERE event_ts <= m_prev2 - INTERVAL 10 MINUTE) AS late_silver,
       count(*) FILTER (WHERE event_ts <= m_prev2 - INTERVAL 2 MINUTE) AS late_gold
FROM marked GROUP BY round_start
"""

WATERMARK_LOSS_PER_MINUTE_SQL = f"""
WITH {_ROUNDS_CTE}
SELECT w AS window_start, count(*) AS valid_rows,
       count(*) FILTER (WHERE event_ts <= m_prev2 - INTERVAL 2 MINUTE) AS late_rows,
       CAST(timezone('UTC', w) AS DATE) AS window_date
FROM (SELECT *, to_timestamp((epoch_us(event_ts) // 60000000) * 60) AS w FROM marked) m
GROUP BY w
"""

_REASONS = """list_filter([
    CASE WHEN event_id IS NULL THEN 'event_id_null' END,
    CASE WHEN event_ts IS NULL THEN 'event_ts_null' END,
    CASE WHEN store_id IS NULL THEN 'store_id_null' END,
    CASE WHEN sku IS NULL THEN 'sku_null' END,
    CASE WHEN qty IS NULL THEN 'qty_null' END,
    CASE WHEN price IS NULL THEN 'price_null' END,
    CASE WHEN qty <= 0 THEN 'qty_not_positive' END,
    CASE WHEN price <= 0 THEN 'price_not_positive' END,
    CASE WHEN channel IS NULL OR channel NOT IN ('web', 'mobile', 'store') THEN 'channel_invalid' END
  ], lambda x: x IS NOT NULL)"""

QUARANTINE_REASON_COUNTS_SQL = f"""
WITH b AS (SELECT CAST(timezone('UTC', _ingest_ts) AS DATE) AS ingest_date, {_REASONS} AS reasons FROM bronze_events),
day AS (SELECT ingest_date, count(*) AS n FROM b GROUP BY ingest_date),
r AS (SELECT ingest_date, unnest(reasons) AS reason FROM b)
SELECT r.ingest_date, reason, count(*) AS "rows", count(*) / any_value(day.n) AS share
FROM r JOIN day USING (ingest_date) GROUP BY r.ingest_date, reason
"""

QUARANTINE_TREND_PER_MINUTE_SQL = f"""
WITH b AS (SELECT to_timestamp((epoch_us(_ingest_ts) // 60000000) * 60) AS w, {_REASONS} AS reasons FROM bronze_events),
tot AS (SELECT w, count(*) AS n FROM b GROUP BY w),
r AS (SELECT w, unnest(reasons) AS reason FROM b)
SELECT r.w AS window_start, r.w + INTERVAL 1 MINUTE AS window_end, reason, count(*) AS "rows",
       count(*) / any_value(tot.n) AS share, CAST(timezone('UTC', r.w) AS DATE) AS window_date
FROM r JOIN tot USING (w) GROUP BY r.w, reason
"""

CONSERVATION_CHECK_SQL = f"""
WITH {VALID_BRONZE_CTE},
b AS (SELECT CAST(timezone('UTC', _ingest_ts) AS DATE) AS d, count(*) AS n FROM bronze_events GROUP BY 1),
v AS (SELECT CAST(timezone('UTC', _ingest_ts) AS DATE) AS d, count(*) AS n FROM valid GROUP BY 1),
s AS (SELECT CAST(timezone('UTC', first_ingest) AS DATE) AS d, count(*) AS n
      FROM (SELECT event_id, min(_ingest_ts) AS first_ingest FROM valid GROUP BY event_id) f GROUP BY 1)
SELECT b.d AS ingest_date, b.n AS bronze_rows, coalesce(v.n, 0) AS valid_rows, b.n - coalesce(v.n, 0) AS quarantined_rows,
       coalesce(s.n, 0) AS silver_rows, coalesce(v.n, 0) - coalesce(s.n, 0) AS duplicates, true AS balanced
FROM b LEFT JOIN v USING (d) LEFT JOIN s USING (d)
"""

# Spark's text of a double: shortest decimal form with a fraction, 'd.dddE7' from 10 million
# up, 'NaN'; and of a UTC timestamp: 'YYYY-MM-DD HH:MM:SS' plus the fraction without
# trailing zeros.
_PRICE_TEXT = """CASE WHEN CAST(price AS VARCHAR) IN ('nan', '-nan') THEN 'NaN'
  WHEN abs(price) >= 10000000 THEN (
    WITH_DIGITS)
  ELSE CAST(price AS VARCHAR) END"""
_DIGITS = "rtrim(replace(CAST(price AS VARCHAR), '.', ''), '0')"
_INT_LEN = "length(split_part(CAST(price AS VARCHAR), '.', 1))"
_PRICE_TEXT = _PRICE_TEXT.replace(
    "WITH_DIGITS",
    f"left({_DIGITS}, 1) || '.' || CASE WHEN length({_DIGITS}) > 1 THEN substr({_DIGITS}, 2) ELSE '0' END"
    f" || 'E' || CAST({_INT_LEN} - 1 AS VARCHAR)",
)
_TS_TEXT = """strftime(timezone('UTC', event_ts), '%Y-%m-%d %H:%M:%S') ||
  CASE WHEN epoch_us(event_ts) % 1000000 <> 0
       THEN '.' || rtrim(lpad(CAST(epoch_us(event_ts) % 1000000 AS VARCHAR), 6, '0'), '0') ELSE '' END"""

CONTENT_FINGERPRINT_SQL = f"""
WITH {VALID_BRONZE_CTE}
SELECT event_id, _ingest_ts, _source_file,
       sha256(concat_ws('||', CAST(store_id AS VARCHAR), sku, channel, {_TS_TEXT}, {_PRICE_TEXT},
                        CAST(qty AS VARCHAR))) AS dedup_comp_key
FROM valid
"""

STORE_DELAY_PROFILE_SQL = f"""
WITH {_ROUNDS_CTE.replace("SELECT v.event_ts, r.round_start", "SELECT v.store_id, v.event_ts, v._ingest_ts, r.round_start")},
d AS (
  SELECT store_id, event_ts, m_prev2,
         floor(epoch_us(_ingest_ts) / 1000000) - floor(epoch_us(event_ts) / 1000000) AS delay
  FROM marked),
r AS (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY delay) AS rn, count(*) OVER (PARTITION BY store_id) AS n
  FROM d)
SELECT store_id, count(*) AS valid_rows, count(*) FILTER (WHERE delay < 0) AS ahead_rows,
       CAST(coalesce(max(CASE WHEN delay < 0 THEN -delay END), 0) AS BIGINT) AS max_lead_sec,
       CAST(max(CASE WHEN rn = ceil(0.5 * n) THEN delay END) AS BIGINT) AS p50_delay_sec,
       CAST(max(CASE WHEN rn = ceil(0.95 * n) THEN delay END) AS BIGINT) AS p95_delay_sec,
       count(*) FILTER (WHERE event_ts <= m_prev2 - INTERVAL 2 MINUTE) AS late_gold_rows
FROM r GROUP BY store_id
"""

SILVER_DATE_SLICE_SQL = """
SELECT * FROM silver_events WHERE event_date BETWEEN DATE '2025-02-26' AND DATE '2025-02-27'
"""

# Default slice of the Silver date-slice job.
DEFAULT_SLICE = (dt.date(2025, 2, 26), dt.date(2025, 2, 27))


def _enriched(spark: SparkSession, root: TableSource) -> DataFrame:
    return enrich.enrich_events(Tables(spark, root).bronze())


def enrich_events(spark: SparkSession, root: TableSource) -> DataFrame:
    """Every Bronze row with Silver's derived columns, Bronze stamps kept."""
    return _enriched(spark, root)


def valid_events(spark: SparkSession, root: TableSource) -> DataFrame:
    """Enriched Bronze rows passing all nine rules, not deduplicated."""
    return quality.valid_events(_enriched(spark, root))


def quarantine_events(spark: SparkSession, root: TableSource) -> DataFrame:
    """Enriched Bronze rows failing a rule, with reasons, written partitioned by
    ``ingest_date`` (adaptive execution spreads a hot day over several writer tasks)."""
    bad = quality.quarantine_events(_enriched(spark, root))
    return write_and_read(spark, bad, "quarantine", "ingest_date")


def _reason_counts(enriched: DataFrame, bucket) -> DataFrame:
    """Quarantined rows per (bucket, reason) with their share of the bucket's Bronze rows.

    One pass over Bronze: each row emits one null-reason row (it counts toward the bucket's
    total) plus one row per failed rule; all are aggregated per (bucket, reason) before the
    shuffle, and the total is read back with a window over those few rows per bucket."""
    reasons = F.when(~quality.is_valid(), quality.reject_reasons()).otherwise(F.array().cast("array<string>"))
    tagged = F.concat(F.array(F.lit(None).cast("string")), reasons)
    per_row = enriched.select(bucket.alias("bucket"), F.explode(tagged).alias("reason"))
    counts = per_row.groupBy("bucket", "reason").agg(F.count(F.lit(1)).alias("rows"))
    total = F.max(F.when(F.col("reason").isNull(), F.col("rows"))).over(Window.partitionBy("bucket"))
    return counts.withColumn("share", F.col("rows") / total).where(F.col("reason").isNotNull())


def quarantine_reason_counts(spark: SparkSession, root: TableSource) -> DataFrame:
    """Quarantined rows per ingest date and reason, with their share of the day's Bronze."""
    counts = _reason_counts(_enriched(spark, root), F.col("ingest_date"))
    return counts.select(F.col("bucket").alias("ingest_date"), "reason", "rows", "share")


def quarantine_trend_per_minute(spark: SparkSession, root: TableSource) -> DataFrame:
    """Quarantined rows per one-minute window of arrival and reason, with their share of the
    Bronze rows that arrived in that minute: the data-quality series beside the Gold
    throughput table."""
    counts = _reason_counts(_enriched(spark, root), F.date_trunc("minute", F.col("_ingest_ts")))
    return counts.select(
        F.col("bucket").alias("window_start"),
        (F.col("bucket") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"),
        "reason",
        "rows",
        "share",
        F.to_date("bucket").alias("window_date"),
    )


def content_fingerprint(spark: SparkSession, root: TableSource) -> DataFrame:
    """The content fingerprint of every valid event."""
    valid = quality.valid_events(_enriched(spark, root))
    return dedup.with_fingerprint(valid).select("event_id", "_ingest_ts", "_source_file", "dedup_comp_key")


def dedup_events(spark: SparkSession, root: TableSource) -> DataFrame:
    """One valid row per event id, the earliest arrival: the replay-safe Silver."""
    return dedup.dedup_events(quality.valid_events(_enriched(spark, root)))


def dedup_by_content(spark: SparkSession, root: TableSource) -> DataFrame:
    """One valid row per content fingerprint, ignoring ids."""
    return dedup.dedup_by_content(quality.valid_events(_enriched(spark, root)))


def dedup_id_or_content(spark: SparkSession, root: TableSource) -> DataFrame:
    """Composite-key dedup: the id, or the fingerprint for rows without one.  The id rule
    is dropped from validation so id-less rows reach the fallback."""
    enriched = _enriched(spark, root)
    candidates = enriched.where(quality.is_valid(require_event_id=False))
    return dedup.dedup_id_or_content(candidates)


def duplicate_report(spark: SparkSession, root: TableSource) -> DataFrame:
    """Event ids delivered more than once: copies, distinct payloads, files, arrival spread.

    Equal payloads of one file are counted within each task first, so a hot id sends one row per
    payload and file, never its events."""
    rows = Tables(spark, root).bronze().where(F.col("event_id").isNotNull())
    payload = F.struct("event_ts", "store_id", "sku", "qty", "price", "channel")
    per_delivery = rows.groupBy("event_id", payload.alias("payload"), "_source_file").agg(
        F.count(F.lit(1)).alias("n"), F.min("_ingest_ts").alias("lo"), F.max("_ingest_ts").alias("hi")
    )
    return per_delivery.groupBy("event_id").agg(
        F.sum("n").cast("long").alias("copies"),
        F.count_distinct("payload").alias("payloads"),
        F.count_distinct("_source_file").alias("files"),
        F.min("lo").alias("first_ingest"),
        F.max("hi").alias("last_ingest"),
    ).where("copies >= 2")


def late_arrivals(spark: SparkSession, root: TableSource) -> DataFrame:
    """Per hourly arrival round: valid rows and those each watermark would drop."""
    return lateness.late_arrivals(quality.valid_events(_enriched(spark, root)).select("event_ts", "_ingest_ts"))


def watermark_loss_per_minute(spark: SparkSession, root: TableSource) -> DataFrame:
    """Per minute: valid rows and those a live Gold stream would lose to its watermark."""
    valid = quality.valid_events(_enriched(spark, root)).select("event_ts", "_ingest_ts")
    return lateness.watermark_loss_per_minute(valid)


def store_delay_profile(spark: SparkSession, root: TableSource) -> DataFrame:
    """Per store: clock lead, exact delay percentiles and rows lost to the Gold watermark."""
    return lateness.store_delay_profile(quality.valid_events(_enriched(spark, root)))


def silver_date_slice(spark: SparkSession, root: TableSource, start_date=None, end_date=None) -> DataFrame:
    """Silver rows of an inclusive event-date range (default 2025-02-26 to 2025-02-27)."""
    start = start_date or DEFAULT_SLICE[0]
    end = end_date or DEFAULT_SLICE[1]
    return serving.date_range_filter(Tables(spark, root).silver(), start, end)


def conservation_check(spark: SparkSession, root: TableSource) -> DataFrame:
    """Per ingest date, validation and dedup lose no Bronze row."""
    return checks.conservation_check(_enriched(spark, root), quality.is_valid())


def gold_backfill_windows(spark: SparkSession, root: TableSource) -> DataFrame:
    """Windows whose Gold counts change when missing Bronze events are merged into Silver."""
    t = Tables(spark, root)
    deduped = dedup.dedup_events(quality.valid_events(enrich.enrich_events(t.bronze())))
    return backfill.backfill_windows(t.silver().select(*SILVER_COLUMNS), deduped)
