"""Gold per-minute tables in batch, the Silver day counts and the cold replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import checks, dedup, enrich, quality, rollup, windows
from ..schemas import METRICS_SCHEMA
from ..session import fresh_dir
from ..sources.layers import Layout, write_partitioned
from .tables import BRONZE, LANDED, METRICS, SILVER, TableSource, Tables, read_written, write_and_read

# Expected-result SQL (DuckDB) for each job, over views named as the stored tables.  Windows are
# epoch-aligned minutes; percentiles are the exact discrete ones at rank ceil(q * n).
_MINUTE = "to_timestamp((epoch_us(event_ts) // 60000000) * 60)"
_DATE_OF = "CAST(timezone('UTC', {0}) AS DATE)"

EVENTS_PER_MINUTE_SQL = f"""
SELECT w AS window_start, w + INTERVAL 1 MINUTE AS window_end, count(*) AS events_count,
       {_DATE_OF.format('w')} AS window_date
FROM (SELECT {_MINUTE} AS w FROM silver_events) s
GROUP BY w
"""

DELAY_BUCKETS_PER_MINUTE_SQL = f"""
SELECT w AS window_start, w + INTERVAL 1 MINUTE AS window_end, delay_bucket, count(*) AS events_count,
       {_DATE_OF.format('w')} AS window_date
FROM (SELECT {_MINUTE} AS w, delay_bucket FROM silver_events) s
GROUP BY w, delay_bucket
"""

_RANKED_DELAYS = f"""
ranked AS (
  SELECT w, d, row_number() OVER (PARTITION BY w ORDER BY d) AS rn, count(*) OVER (PARTITION BY w) AS n
  FROM (SELECT {_MINUTE} AS w, processing_delay_sec AS d FROM silver_events) s
)"""


def _rank_pick(q: str) -> str:
    return f"CAST(max(CASE WHEN rn = ceil({q} * n) THEN d END) AS BIGINT)"


LATENCY_PERCENTILES_PER_MINUTE_SQL = f"""
WITH {_RANKED_DELAYS}
SELECT w AS window_start, w + INTERVAL 1 MINUTE AS window_end,
       {_rank_pick('0.5')} AS p50_delay_sec, {_rank_pick('0.9')} AS p90_delay_sec,
       {_rank_pick('0.99')} AS p99_delay_sec, {_DATE_OF.format('w')} AS window_date
FROM ranked GROUP BY w
"""

EXACT_DELAY_PERCENTILES_PER_MINUTE_SQL = f"""
WITH {_RANKED_DELAYS}
SELECT w AS window_start, w + INTERVAL 1 MINUTE AS window_end, CAST(count(*) AS BIGINT) AS n,
       {_rank_pick('0.5')} AS p50_delay_sec, {_rank_pick('0.9')} AS p90_delay_sec,
       {_rank_pick('0.95')} AS p95_delay_sec, {_rank_pick('0.99')} AS p99_delay_sec,
       {_DATE_OF.format('w')} AS window_date
FROM ranked GROUP BY w
"""

DAILY_EVENT_COUNTS_SQL = """
SELECT event_date, count(*) AS events_count FROM silver_events GROUP BY event_date
"""

# NaN is told by its text: Parquet statistics leave it out, so DuckDB takes isnan to be false.
DAILY_SALES_SQL = """
SELECT event_date, store_id, channel, count(*) AS sales, CAST(sum(qty) AS BIGINT) AS units,
       coalesce(sum(price * qty) FILTER (WHERE price::VARCHAR <> 'nan'), 0.0) AS revenue,
       count(*) FILTER (WHERE price::VARCHAR = 'nan') AS unpriced_sales
FROM (SELECT *, row_number() OVER (PARTITION BY event_id, dedup_comp_key ORDER BY _ingest_ts, _source_file, _run_id) AS copy
      FROM silver_events) s
WHERE copy = 1 GROUP BY event_date, store_id, channel
"""

DELAY_BUCKET_DAILY_SHARE_SQL = """
SELECT event_date, delay_bucket, count(*) AS events_count,
       count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS share
FROM silver_events GROUP BY event_date, delay_bucket
"""

LAYER_ROW_COUNTS_SQL = """
SELECT 'landed_lines' AS layer, count(*) AS "rows" FROM landed_lines
UNION ALL SELECT 'bronze_events', count(*) FROM bronze_events
UNION ALL SELECT 'silver_events', count(*) FROM silver_events
UNION ALL SELECT 'minute_metrics', count(*) FROM minute_metrics
"""


def events_per_minute(spark: SparkSession, root: TableSource) -> DataFrame:
    """Silver rows per one-minute window, written partitioned by ``window_date``."""
    gold = windows.events_per_minute(Tables(spark, root).silver().select("event_ts"))
    return write_and_read(spark, gold, "gold-events-per-minute", "window_date")


def delay_buckets_per_minute(spark: SparkSession, root: TableSource) -> DataFrame:
    """Silver rows per one-minute window and stored delay bucket, partitioned by date."""
    gold = windows.delay_buckets_per_minute(Tables(spark, root).silver().select("event_ts", "delay_bucket"))
    return write_and_read(spark, gold, "gold-delay-buckets", "window_date")


def latency_percentiles_per_minute(spark: SparkSession, root: TableSource) -> DataFrame:
    """Approximate p50/p90/p99 delay per window from one sketch, partitioned by date."""
    gold = windows.latency_percentiles_per_minute(
        Tables(spark, root).silver().select("event_ts", "processing_delay_sec")
    )
    return write_and_read(spark, gold, "gold-latency-percentiles", "window_date")


def exact_delay_percentiles_per_minute(spark: SparkSession, root: TableSource) -> DataFrame:
    """Exact discrete delay percentiles per window, the yardstick for the approximate ones."""
    return windows.exact_delay_percentiles_per_minute(
        Tables(spark, root).silver().select("event_ts", "processing_delay_sec")
    )


def delay_metrics_per_minute(spark: SparkSession, root: TableSource) -> DataFrame:
    """Gold pipeline metrics per window in batch, partitioned by date."""
    gold = windows.pipeline_metrics_per_minute(
        Tables(spark, root).silver().select("event_ts", "processing_delay_sec")
    )
    return write_and_read(spark, gold, "gold-pipeline-metrics", "window_date")


def daily_sales(spark: SparkSession, root: TableSource) -> DataFrame:
    """Sales, units and revenue per day, store and channel, each event counted once; written
    partitioned by ``event_date``."""
    sales = windows.daily_sales(dedup.one_copy_of_each(Tables(spark, root).silver()))
    return write_and_read(spark, sales, "gold-daily-sales", "event_date")


def daily_event_counts(spark: SparkSession, root: TableSource) -> DataFrame:
    """Silver rows per event date."""
    return windows.daily_event_counts(Tables(spark, root).silver().select("event_date"))


def delay_bucket_daily_share(spark: SparkSession, root: TableSource) -> DataFrame:
    """Silver rows per event date and bucket, with the bucket's share of the day."""
    return windows.delay_bucket_daily_share(Tables(spark, root).silver().select("event_date", "delay_bucket"))


def layer_row_counts(spark: SparkSession, root: TableSource) -> DataFrame:
    """Row counts of the four stored layers."""
    t = Tables(spark, root)
    return checks.layer_row_counts({name: t.read(name) for name in (LANDED, BRONZE, SILVER, METRICS)})


def rebuild_layers(spark: SparkSession, bronze: DataFrame, layout: Layout, run_id: str | None = None) -> dict[str, str]:
    """Rebuild Silver, quarantine and the four Gold tables in batch from immutable Bronze
    into ``layout``, a fresh root: nothing is dropped as late, nothing old is touched.

    Silver is written once and the Gold tables are computed from the written Silver, so
    the enrichment and dedup run once.  Returns the output path of each layer."""
    enriched = enrich.enrich_events(bronze, run_id=run_id)
    silver = dedup.dedup_events(quality.valid_events(enriched))
    paths = {name: layout.output(name) for name in (
        Layout.SILVER, Layout.QUARANTINE, Layout.GOLD_EVENTS, Layout.GOLD_BUCKETS,
        Layout.GOLD_PERCENTILES, Layout.GOLD_METRICS)}
    write_partitioned(silver, paths[Layout.SILVER], "event_date", mode="errorifexists")
    write_partitioned(
        quality.quarantine_events(enriched), paths[Layout.QUARANTINE], "ingest_date", mode="errorifexists"
    )
    stored = read_written(spark, paths[Layout.SILVER], silver.schema, "event_date")
    gold = {
        Layout.GOLD_EVENTS: windows.events_per_minute(stored),
        Layout.GOLD_BUCKETS: windows.delay_buckets_per_minute(stored),
        Layout.GOLD_PERCENTILES: windows.latency_percentiles_per_minute(stored),
        Layout.GOLD_METRICS: windows.pipeline_metrics_per_minute(stored),
    }
    for name, df in gold.items():
        write_partitioned(df, paths[name], "window_date", mode="errorifexists")
    return paths


def cold_replay(spark: SparkSession, root: TableSource) -> DataFrame:
    """Rebuild every layer from Bronze under a new root and return the rebuilt metrics."""
    layout = Layout(fresh_dir(spark, "replay"))
    paths = rebuild_layers(spark, Tables(spark, root).bronze(), layout)
    return read_written(spark, paths[Layout.GOLD_METRICS], METRICS_SCHEMA, "window_date")


def delay_percentiles_rollup(spark: SparkSession, root: TableSource) -> DataFrame:
    """Delay percentiles per hour and day, rolled up from a stored summary of every minute."""
    summaries = rollup.delay_summaries(Tables(spark, root).silver().select("event_ts", "processing_delay_sec"))
    return rollup.delay_percentiles(write_and_read(spark, summaries, "delay-summaries", "window_date"))
