"""Physical plans: pruning reaches the scan, top-k stays a top-k, no Python in the hot path."""

import pytest

from lakepulse.operators import dedup, enrich, quality, serving, windows
from lakepulse.plans import gold, serving as serving_jobs, silver
from lakepulse.plans.tables import Tables
from lakepulse.sources.layers import write_partitioned


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def partitioned_silver(spark, sf01, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("silver") / "events")
    write_partitioned(Tables(spark, sf01).silver(), path, "event_date", mode="errorifexists")
    return path


def test_date_slice_reads_only_its_partitions(spark, partitioned_silver):
    df = serving.date_range_filter(spark.read.parquet(partitioned_silver), "2025-02-26", "2025-02-27")
    text = plan(df)
    part_filters = [ln for ln in text.split(",") if "event_date" in ln]
    assert "PartitionFilters: [isnotnull(event_date" in text
    assert any("2025-02-26" in ln for ln in part_filters) and any("2025-02-27" in ln for ln in part_filters)
    assert "DataFilters: []" in text


def test_gold_scan_reads_only_needed_columns(spark, sf01):
    df = windows.pipeline_metrics_per_minute(Tables(spark, sf01).silver())
    text = plan(df)
    assert "ReadSchema: struct<event_ts:timestamp,processing_delay_sec:bigint>" in text


def test_filters_reach_the_scan(spark, sf01):
    df = quality.valid_events(enrich.enrich_events(Tables(spark, sf01).bronze()))
    assert "PushedFilters: [IsNotNull(event_id)" in plan(df)


@pytest.mark.parametrize("job", [serving_jobs.latest_kpi, serving_jobs.recent_health, serving_jobs.events_volume])
def test_top_k_is_take_ordered(spark, sf01, job):
    assert "TakeOrderedAndProject" in plan(job(spark, sf01))


def test_dedup_is_an_aggregate_with_partial_step(spark, sf01):
    text = plan(dedup.dedup_events(quality.valid_events(enrich.enrich_events(Tables(spark, sf01).bronze()))))
    assert "partial_min" in text
    assert "Window" not in text


@pytest.mark.parametrize(
    "job",
    [gold.exact_delay_percentiles_per_minute, silver.dedup_events, silver.quarantine_reason_counts,
     silver.late_arrivals, serving_jobs.metrics_invariants, silver.duplicate_report],
)
def test_no_python_evaluation(spark, sf01, job):
    text = plan(job(spark, sf01))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text
