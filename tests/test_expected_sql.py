"""Each job against its expected-result SQL, run by DuckDB over the same tables."""

import pytest

from lakepulse.plans import gold, landing, serving, silver

from .conftest import duck_for
from .helpers import as_multiset, rows_of

CASES = [
    ("events_per_minute", gold.events_per_minute, gold.EVENTS_PER_MINUTE_SQL),
    ("delay_buckets_per_minute", gold.delay_buckets_per_minute, gold.DELAY_BUCKETS_PER_MINUTE_SQL),
    ("latency_percentiles_per_minute", gold.latency_percentiles_per_minute, gold.LATENCY_PERCENTILES_PER_MINUTE_SQL),
    (
        "exact_delay_percentiles_per_minute",
        gold.exact_delay_percentiles_per_minute,
        gold.EXACT_DELAY_PERCENTILES_PER_MINUTE_SQL,
    ),
    ("layer_row_counts", gold.layer_row_counts, gold.LAYER_ROW_COUNTS_SQL),
    ("daily_event_counts", gold.daily_event_counts, gold.DAILY_EVENT_COUNTS_SQL),
    ("delay_bucket_daily_share", gold.delay_bucket_daily_share, gold.DELAY_BUCKET_DAILY_SHARE_SQL),
    ("freshness_gap", serving.freshness_gap, serving.FRESHNESS_GAP_SQL),
    ("kpi_defaults", serving.kpi_defaults, serving.KPI_DEFAULTS_SQL),
    ("freshness_status", serving.freshness_status, serving.FRESHNESS_STATUS_SQL),
    ("latency_status", serving.latency_status, serving.LATENCY_STATUS_SQL),
    ("health_alerts", serving.health_alerts, serving.HEALTH_ALERTS_SQL),
    ("alert_incidents", serving.alert_incidents, serving.ALERT_INCIDENTS_SQL),
    ("metrics_invariants", serving.metrics_invariants, serving.METRICS_INVARIANTS_SQL),
    ("metrics_gaps", serving.metrics_gaps, serving.METRICS_GAPS_SQL),
    ("metrics_duplicate_windows", serving.metrics_duplicate_windows, serving.METRICS_DUPLICATE_WINDOWS_SQL),
    ("throughput_anomalies", serving.throughput_anomalies, serving.THROUGHPUT_ANOMALIES_SQL),
    ("latest_kpi", serving.latest_kpi, serving.LATEST_KPI_SQL),
    ("dashboard_snapshot", serving.dashboard_snapshot, serving.DASHBOARD_SNAPSHOT_SQL),
    ("silver_schema_check", serving.silver_schema_check, serving.SILVER_SCHEMA_CHECK_SQL),
    ("metrics_trend", serving.metrics_trend, serving.METRICS_TREND_SQL),
    ("recent_metrics", serving.recent_metrics, serving.RECENT_METRICS_SQL),
    ("recent_health", serving.recent_health, serving.RECENT_HEALTH_SQL),
    ("delay_trend", serving.delay_trend, serving.DELAY_TREND_SQL),
    ("events_volume", serving.events_volume, serving.EVENTS_VOLUME_SQL),
    ("metrics_preview", serving.metrics_preview, serving.METRICS_PREVIEW_SQL),
    ("trend_series", serving.trend_series, serving.TREND_SERIES_SQL),
    ("landed_file_audit", landing.landed_file_audit, landing.LANDED_FILE_AUDIT_SQL),
    ("event_ts_form_report", landing.event_ts_form_report, landing.EVENT_TS_FORM_REPORT_SQL),
    ("unknown_field_report", landing.unknown_field_report, landing.UNKNOWN_FIELD_REPORT_SQL),
    ("quarantine_reason_counts", silver.quarantine_reason_counts, silver.QUARANTINE_REASON_COUNTS_SQL),
    ("quarantine_trend_per_minute", silver.quarantine_trend_per_minute, silver.QUARANTINE_TREND_PER_MINUTE_SQL),
    ("conservation_check", silver.conservation_check, silver.CONSERVATION_CHECK_SQL),
    ("content_fingerprint", silver.content_fingerprint, silver.CONTENT_FINGERPRINT_SQL),
    ("duplicate_report", silver.duplicate_report, silver.DUPLICATE_REPORT_SQL),
    ("late_arrivals", silver.late_arrivals, silver.LATE_ARRIVALS_SQL),
    ("watermark_loss_per_minute", silver.watermark_loss_per_minute, silver.WATERMARK_LOSS_PER_MINUTE_SQL),
    ("silver_date_slice", silver.silver_date_slice, silver.SILVER_DATE_SLICE_SQL),
    ("store_delay_profile", silver.store_delay_profile, silver.STORE_DELAY_PROFILE_SQL),
]

# Jobs whose output order is part of their meaning (charts and reports read top down).
ORDERED = {"metrics_trend", "delay_trend", "trend_series"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql(spark, data_dir, folder, name, job, sql):
    root = f"{data_dir}/{folder}"
    got = rows_of(job(spark, root).collect())
    want = rows_of(duck_for(root).sql(sql).fetchall())
    assert len(got) == len(want)
    assert as_multiset(got) == as_multiset(want)


def test_fingerprint_texts_at_large_prices(spark, data_dir):
    """sf0.1 holds valid prices of 10 million and more, written as '1.2345E7'."""
    root = f"{data_dir}/sf0.1"
    got = rows_of(silver.content_fingerprint(spark, root).collect())
    want = rows_of(duck_for(root).sql(silver.CONTENT_FINGERPRINT_SQL).fetchall())
    assert as_multiset(got) == as_multiset(want)


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_reports_keep_their_order(spark, sf01, name):
    job, sql = {c[0]: (c[1], c[2]) for c in CASES}[name]
    got = rows_of(job(spark, sf01).collect())
    want = rows_of(duck_for(sf01).sql(sql).fetchall())
    # Ties (same window_start and computed_at) are interchangeable; compare the sort keys.
    assert [r[0] for r in got] == [r[0] for r in want]
