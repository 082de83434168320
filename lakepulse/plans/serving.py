"""Dashboard and saved-report jobs over the Gold pipeline metrics table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import checks, health, throughput
from ..operators import serving as Q
from ..sources.layers import Layout
from .tables import TableSource, Tables

# Expected-result SQL (DuckDB) over the view minute_metrics.
_NEWEST_FIRST = "ORDER BY window_start DESC, computed_at DESC"
_FRESH = """CASE WHEN latest_event_ts_seen IS NULL THEN NULL ELSE greatest(0,
    CAST(trunc((epoch_us({as_of}) - epoch_us(latest_event_ts_seen)) / 1000000) AS BIGINT)) END"""
_FRESH_STATUS = """CASE WHEN {g} IS NULL THEN 'Unknown' WHEN {g} < 10 THEN 'Healthy'
    WHEN {g} < 30 THEN 'Warning' ELSE 'Critical' END"""
_LAT_STATUS = """CASE WHEN p95_processing_delay_sec IS NULL THEN 'Unknown' WHEN p95_processing_delay_sec < 300
    THEN 'Healthy' WHEN p95_processing_delay_sec < 900 THEN 'Warning' ELSE 'Critical' END"""
# Halves away from zero on the shortest decimal text of the double.
_ROUND2 = "CAST(round(CAST(CAST(avg_processing_delay_sec AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE)"
_LOOKBACK = "window_start >= (SELECT max(window_end) FROM minute_metrics) - INTERVAL 1 DAY"

THROUGHPUT_ANOMALIES_SQL = """
WITH m AS (SELECT to_timestamp((epoch_us(window_start) // 60000000) * 60) AS w,
                  arg_max(events_valid_count, (computed_at, events_valid_count)) AS n FROM minute_metrics GROUP BY 1),
every AS (SELECT unnest(generate_series(min(w), max(w), INTERVAL 1 MINUTE)) AS w FROM m),
f AS (SELECT w, coalesce(n, 0) AS n, row_number() OVER (ORDER BY w) AS i,
             sum(coalesce(n, 0)) OVER (ORDER BY w ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS before
      FROM every LEFT JOIN m USING (w))
SELECT w AS window_start, n AS events, before / 60 AS expected_events, CASE WHEN n * 60 > before * 3 THEN 'spike' ELSE 'drop' END AS kind
FROM f WHERE i > 60 AND before >= 60 AND (n * 60 > before * 3 OR n * 180 < before)
"""

FRESHNESS_GAP_SQL = f"""
SELECT window_start, window_end, latest_event_ts_seen, computed_at, {_FRESH.format(as_of='window_end')} AS freshness_gap_sec
FROM minute_metrics
"""

KPI_DEFAULTS_SQL = """
SELECT window_start, computed_at, coalesce(events_valid_count, 0) AS events_per_min,
       coalesce(avg_processing_delay_sec, 0.0) AS avg_delay_sec,
       coalesce(CAST(p95_processing_delay_sec AS DOUBLE), 0.0) AS p95_delay_sec
FROM minute_metrics
"""

FRESHNESS_STATUS_SQL = f"""
SELECT window_start, computed_at, g AS freshness_gap_sec, {_FRESH_STATUS.format(g='g')} AS freshness_status
FROM (SELECT *, {_FRESH.format(as_of='window_end')} AS g FROM minute_metrics) m
"""

LATENCY_STATUS_SQL = f"""
SELECT window_start, computed_at, p95_processing_delay_sec, {_LAT_STATUS} AS latency_status FROM minute_metrics
"""

HEALTH_ALERTS_SQL = f"""
SELECT window_start, computed_at, fs AS freshness_status, ls AS latency_status,
       CASE WHEN fs = 'Critical' OR ls = 'Critical' THEN 'error' ELSE 'warning' END AS level
FROM (SELECT window_start, computed_at, {_FRESH_STATUS.format(g='g')} AS fs, {_LAT_STATUS} AS ls
      FROM (SELECT *, {_FRESH.format(as_of='window_end')} AS g FROM minute_metrics) a) b
WHERE fs IN ('Warning', 'Critical') OR ls IN ('Warning', 'Critical')
"""

LATEST_KPI_SQL = f"""
SELECT window_start, window_end, events_valid_count, avg_processing_delay_sec, p95_processing_delay_sec,
       latest_event_ts_seen, computed_at
FROM minute_metrics {_NEWEST_FIRST} LIMIT 1
"""

METRICS_TREND_SQL = f"""
SELECT window_start, events_valid_count, avg_processing_delay_sec, p95_processing_delay_sec,
       latest_event_ts_seen, computed_at
FROM minute_metrics WHERE {_LOOKBACK} ORDER BY window_start, computed_at
"""

RECENT_METRICS_SQL = f"""
SELECT window_start, window_end, events_valid_count, avg_processing_delay_sec, p95_processing_delay_sec,
       latest_event_ts_seen, computed_at
FROM minute_metrics WHERE {_LOOKBACK} {_NEWEST_FIRST} LIMIT 100
"""

RECENT_HEALTH_SQL = f"""
SELECT window_start, window_end, events_valid_count, {_ROUND2} AS avg_processing_delay_sec,
       p95_processing_delay_sec, latest_event_ts_seen, computed_at,
       CAST(floor(epoch_us(computed_at) / 1000000) - floor(epoch_us(latest_event_ts_seen) / 1000000) AS BIGINT)
         AS freshness_gap_sec
FROM minute_metrics {_NEWEST_FIRST} LIMIT 60
"""

DELAY_TREND_SQL = f"""
SELECT window_start, {_ROUND2} AS avg_processing_delay_sec, p95_processing_delay_sec
FROM minute_metrics ORDER BY window_start, computed_at
"""

EVENTS_VOLUME_SQL = f"""
SELECT window_start, events_valid_count FROM minute_metrics {_NEWEST_FIRST} LIMIT 60
"""

METRICS_PREVIEW_SQL = f"""
SELECT * FROM minute_metrics {_NEWEST_FIRST} LIMIT 10
"""

TREND_SERIES_SQL = f"""
SELECT window_start, series, value FROM (
  SELECT window_start, computed_at, 0 AS o, 'events_valid_count' AS series, CAST(events_valid_count AS DOUBLE) AS value
  FROM minute_metrics WHERE {_LOOKBACK}
  UNION ALL SELECT window_start, computed_at, 1, 'avg_processing_delay_sec', avg_processing_delay_sec
  FROM minute_metrics WHERE {_LOOKBACK}
  UNION ALL SELECT window_start, computed_at, 2, 'p95_processing_delay_sec', CAST(p95_processing_delay_sec AS DOUBLE)
  FROM minute_metrics WHERE {_LOOKBACK}
) s ORDER BY window_start, o
"""

METRICS_GAPS_SQL = """
SELECT prev + INTERVAL 1 MINUTE AS gap_start, cur AS gap_end,
       CAST(datediff('minute', prev + INTERVAL 1 MINUTE, cur) AS BIGINT) AS missing_minutes
FROM (SELECT window_start AS cur, lag(window_start) OVER (ORDER BY window_start) AS prev
      FROM (SELECT DISTINCT window_start FROM minute_metrics) d) p
WHERE prev IS NOT NULL AND cur > prev + INTERVAL 1 MINUTE
  AND datediff('minute', prev + INTERVAL 1 MINUTE, cur) >= 10
"""

METRICS_DUPLICATE_WINDOWS_SQL = """
SELECT window_start, count(*) AS "rows",
       count(DISTINCT (window_start, window_end, events_valid_count, avg_processing_delay_sec,
                       p95_processing_delay_sec, latest_event_ts_seen, computed_at, window_date)) AS versions,
       min(computed_at) AS first_computed, max(computed_at) AS last_computed,
       max(events_valid_count) - min(events_valid_count) AS count_spread
FROM minute_metrics GROUP BY window_start HAVING count(*) > 1
"""

METRICS_INVARIANTS_SQL = """
WITH d AS (SELECT DISTINCT window_start FROM minute_metrics),
p AS (SELECT window_start AS cur, lag(window_start) OVER (ORDER BY window_start) AS prev FROM d),
dup AS (SELECT count(*) AS n FROM minute_metrics WHERE window_start IN
        (SELECT window_start FROM minute_metrics GROUP BY window_start HAVING count(*) > 1)),
r AS (
  SELECT
    count(*) FILTER (WHERE NOT coalesce(window_end = window_start + INTERVAL 1 MINUTE, false)) AS window_length,
    count(*) FILTER (WHERE NOT coalesce(epoch_us(window_start) % 60000000 = 0, false)) AS window_alignment,
    count(*) FILTER (WHERE NOT coalesce(events_valid_count >= 0, false)) AS count_non_negative,
    count(*) FILTER (WHERE avg_processing_delay_sec IS NULL OR p95_processing_delay_sec IS NULL) AS delay_present,
    count(*) FILTER (WHERE NOT coalesce(latest_event_ts_seen >= window_start AND latest_event_ts_seen < window_end, false))
      AS latest_in_window,
    count(*) FILTER (WHERE NOT coalesce(window_date = CAST(timezone('UTC', window_start) AS DATE), false)) AS window_date,
    count(*) FILTER (WHERE p95_processing_delay_sec < avg_processing_delay_sec) AS p95_below_mean
  FROM minute_metrics)
SELECT 'window_length' AS "check", 'failure' AS kind, CAST(window_length AS BIGINT) AS violations FROM r
UNION ALL SELECT 'window_alignment', 'failure', window_alignment FROM r
UNION ALL SELECT 'count_non_negative', 'failure', count_non_negative FROM r
UNION ALL SELECT 'delay_present', 'failure', delay_present FROM r
UNION ALL SELECT 'latest_in_window', 'failure', latest_in_window FROM r
UNION ALL SELECT 'window_date', 'failure', window_date FROM r
UNION ALL SELECT 'duplicate_window', 'failure', n FROM dup
UNION ALL SELECT 'gap', 'report', count(*) FILTER (WHERE cur > prev + INTERVAL 1 MINUTE) FROM p
UNION ALL SELECT 'p95_below_mean', 'report', p95_below_mean FROM r
"""


DASHBOARD_SNAPSHOT_SQL = f"""
WITH newest AS (SELECT * FROM minute_metrics {_NEWEST_FIRST} LIMIT 1),
g AS (SELECT *, {_FRESH.format(as_of='(SELECT max(computed_at) FROM minute_metrics)')} AS gap FROM newest)
SELECT window_start, coalesce(events_valid_count, 0) AS events_per_min,
       coalesce(avg_processing_delay_sec, 0.0) AS avg_delay_sec,
       coalesce(CAST(p95_processing_delay_sec AS DOUBLE), 0.0) AS p95_delay_sec,
       gap AS freshness_gap_sec, {_FRESH_STATUS.format(g='gap')} AS freshness_status, {_LAT_STATUS} AS latency_status
FROM g
"""

SILVER_SCHEMA_CHECK_SQL = """
WITH expected(column_name, expected_type, pos) AS (VALUES
  ('event_id', 'string', 1), ('event_ts', 'timestamp', 2), ('store_id', 'int', 3), ('sku', 'string', 4),
  ('qty', 'int', 5), ('price', 'double', 6), ('channel', 'string', 7), ('_ingest_ts', 'timestamp', 8),
  ('_source_file', 'string', 9), ('_run_id', 'string', 10), ('_pipeline_version', 'string', 11),
  ('event_date', 'date', 12), ('ingest_date', 'date', 13), ('event_hour', 'int', 14),
  ('processing_delay_sec', 'bigint', 15), ('delay_bucket', 'string', 16), ('dedup_comp_key', 'string', 17)),
actual AS (
  SELECT column_name, CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
    WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date' WHEN 'BIGINT' THEN 'bigint'
    ELSE lower(column_type) END AS actual_type
  FROM (DESCRIBE silver_events))
SELECT coalesce(e.column_name, a.column_name) AS column_name, e.expected_type, a.actual_type,
       coalesce(e.expected_type = a.actual_type, false) AS ok
FROM expected e FULL OUTER JOIN actual a ON e.column_name = a.column_name
"""

ALERT_INCIDENTS_SQL = f"""
WITH a AS (
  SELECT window_start, p95_processing_delay_sec AS p95, fs, ls
  FROM (SELECT *, {_FRESH_STATUS.format(g='g')} AS fs, {_LAT_STATUS} AS ls
        FROM (SELECT *, {_FRESH.format(as_of='window_end')} AS g FROM minute_metrics) x) y
  WHERE fs IN ('Warning', 'Critical') OR ls IN ('Warning', 'Critical')),
m AS (
  SELECT window_start, max(CASE WHEN fs = 'Critical' OR ls = 'Critical' THEN 1 ELSE 0 END) AS err, max(p95) AS p95
  FROM a GROUP BY window_start),
k AS (SELECT *, epoch(window_start) // 60 - row_number() OVER (ORDER BY window_start) AS island FROM m)
SELECT min(window_start) AS incident_start, max(window_start) + INTERVAL 1 MINUTE AS incident_end,
       count(*) AS minutes, CASE WHEN max(err) = 1 THEN 'error' ELSE 'warning' END AS level,
       max(p95) AS max_p95_delay_sec
FROM k GROUP BY island
"""


def _metrics(spark: SparkSession, root: TableSource) -> DataFrame:
    return Tables(spark, root).metrics()


def _dated(root: TableSource) -> bool:
    """Whether the metrics lie in date partitions that this library wrote, which a look-back can skip."""
    return isinstance(root, Layout)


def throughput_anomalies(spark: SparkSession, root: TableSource) -> DataFrame:
    """Minutes with far more or far fewer events than the hour before, silent ones included."""
    return throughput.throughput_anomalies(_metrics(spark, root))


def freshness_gap(spark: SparkSession, root: TableSource, as_of=None) -> DataFrame:
    """Seconds since each row's latest event (as_of defaults to the row's window_end)."""
    return health.with_freshness_gap(_metrics(spark, root), as_of)


def alert_incidents(spark: SparkSession, root: TableSource, as_of=None) -> DataFrame:
    """Consecutive alerting minutes merged into incidents with length, level and peak p95."""
    return health.alert_incidents(_metrics(spark, root), as_of)


def kpi_defaults(spark: SparkSession, root: TableSource) -> DataFrame:
    return health.kpi_defaults(_metrics(spark, root))


def freshness_status(spark: SparkSession, root: TableSource, as_of=None) -> DataFrame:
    return health.freshness_status(_metrics(spark, root), as_of)


def latency_status(spark: SparkSession, root: TableSource) -> DataFrame:
    return health.latency_status(_metrics(spark, root))


def health_alerts(spark: SparkSession, root: TableSource, as_of=None) -> DataFrame:
    return health.health_alerts(_metrics(spark, root), as_of)


def dashboard_snapshot(spark: SparkSession, root: TableSource, as_of=None, days: float = Q.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Loads one dashboard refresh (KPI card, trend and recent rows) and returns the KPI card
    row; an empty table is reported in the log and gives no row."""
    refresh = dashboard_refresh(spark, root, as_of, days)
    refresh.load()
    return refresh.kpi


def dashboard_refresh(spark: SparkSession, root: TableSource, as_of=None, days: float = Q.DEFAULT_LOOKBACK_DAYS):
    return health.dashboard_refresh(_metrics(spark, root), days, as_of, _dated(root))


def latest_kpi(spark: SparkSession, root: TableSource) -> DataFrame:
    return Q.latest_kpi(_metrics(spark, root))


def metrics_trend(spark: SparkSession, root: TableSource, days: float = Q.DEFAULT_LOOKBACK_DAYS, as_of=None) -> DataFrame:
    return Q.metrics_trend(_metrics(spark, root), days, as_of, _dated(root))


def recent_metrics(spark: SparkSession, root: TableSource, days: float = Q.DEFAULT_LOOKBACK_DAYS, as_of=None) -> DataFrame:
    return Q.recent_metrics(_metrics(spark, root), days, as_of, prune_partitions=_dated(root))


def recent_health(spark: SparkSession, root: TableSource) -> DataFrame:
    return Q.recent_health(_metrics(spark, root))


def delay_trend(spark: SparkSession, root: TableSource) -> DataFrame:
    return Q.delay_trend(_metrics(spark, root))


def events_volume(spark: SparkSession, root: TableSource) -> DataFrame:
    return Q.events_volume(_metrics(spark, root))


def metrics_preview(spark: SparkSession, root: TableSource) -> DataFrame:
    return Q.metrics_preview(_metrics(spark, root))


def trend_series(spark: SparkSession, root: TableSource, days: float = Q.DEFAULT_LOOKBACK_DAYS, as_of=None) -> DataFrame:
    return Q.trend_series(_metrics(spark, root), days, as_of, _dated(root))


def metrics_invariants(spark: SparkSession, root: TableSource) -> DataFrame:
    return checks.metrics_invariants(_metrics(spark, root))


def metrics_gaps(spark: SparkSession, root: TableSource, min_minutes: int = 10) -> DataFrame:
    return checks.metrics_gaps(_metrics(spark, root), min_minutes)


def metrics_duplicate_windows(spark: SparkSession, root: TableSource) -> DataFrame:
    return checks.metrics_duplicate_windows(_metrics(spark, root))


def silver_schema_check(spark: SparkSession, root: TableSource) -> DataFrame:
    """The stored Silver schema against the 17-column layout (reads metadata only)."""
    return checks.silver_schema_check(spark, Tables(spark, root).silver().schema)
