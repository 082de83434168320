"""Batch jobs by name, for the command line and for schedulers that start jobs by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from . import gold, landing, replay, reports, serving, silver

Job = Callable[[SparkSession, str], DataFrame]

BATCH_JOBS: dict[str, Job] = {
    "events_per_minute": gold.events_per_minute,
    "delay_buckets_per_minute": gold.delay_buckets_per_minute,
    "latency_percentiles_per_minute": gold.latency_percentiles_per_minute,
    "exact_delay_percentiles_per_minute": gold.exact_delay_percentiles_per_minute,
    "delay_metrics_per_minute": gold.delay_metrics_per_minute,
    "daily_event_counts": gold.daily_event_counts,
    "delay_bucket_daily_share": gold.delay_bucket_daily_share,
    "layer_row_counts": gold.layer_row_counts,
    "cold_replay": gold.cold_replay,
    "daily_sales": gold.daily_sales,
    "delay_percentiles_rollup": gold.delay_percentiles_rollup,
    "enrich_events": silver.enrich_events,
    "valid_events": silver.valid_events,
    "quarantine_events": silver.quarantine_events,
    "quarantine_reason_counts": silver.quarantine_reason_counts,
    "quarantine_trend_per_minute": silver.quarantine_trend_per_minute,
    "content_fingerprint": silver.content_fingerprint,
    "dedup_events": silver.dedup_events,
    "dedup_by_content": silver.dedup_by_content,
    "dedup_id_or_content": silver.dedup_id_or_content,
    "duplicate_report": silver.duplicate_report,
    "late_arrivals": silver.late_arrivals,
    "watermark_loss_per_minute": silver.watermark_loss_per_minute,
    "store_delay_profile": silver.store_delay_profile,
    "silver_date_slice": silver.silver_date_slice,
    "conservation_check": silver.conservation_check,
    "gold_backfill_windows": silver.gold_backfill_windows,
    "latest_kpi": serving.latest_kpi,
    "metrics_trend": serving.metrics_trend,
    "recent_metrics": serving.recent_metrics,
    "recent_health": serving.recent_health,
    "delay_trend": serving.delay_trend,
    "events_volume": serving.events_volume,
    "metrics_preview": serving.metrics_preview,
    "trend_series": serving.trend_series,
    "dashboard_snapshot": serving.dashboard_snapshot,
    "freshness_gap": serving.freshness_gap,
    "kpi_defaults": serving.kpi_defaults,
    "freshness_status": serving.freshness_status,
    "latency_status": serving.latency_status,
    "health_alerts": serving.health_alerts,
    "alert_incidents": serving.alert_incidents,
    "metrics_invariants": serving.metrics_invariants,
    "metrics_gaps": serving.metrics_gaps,
    "throughput_anomalies": serving.throughput_anomalies,
    "metrics_duplicate_windows": serving.metrics_duplicate_windows,
    "silver_schema_check": serving.silver_schema_check,
    "raw_parse_keep_corrupt": landing.raw_parse_keep_corrupt,
    "unknown_field_report": landing.unknown_field_report,
    "event_ts_form_report": landing.event_ts_form_report,
    "landed_file_audit": landing.landed_file_audit,
    "replay_equivalence": replay.replay_equivalence,
    "saved_sql_reports": reports.saved_sql_reports,
    "gold_coverage": reports.run_sql_file,
}
