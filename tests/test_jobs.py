"""Jobs that write layers or take parameters: replay, reports, dashboard, look-back."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakepulse.operators import checks, serving
from lakepulse.plans import backfill, gold, replay, reports
from lakepulse.plans import serving as serving_jobs
from lakepulse.plans import silver as silver_jobs
from lakepulse.plans.tables import Tables
from lakepulse.schemas import METRICS_COLUMNS
from lakepulse.sources.layers import Layout, read_layer, write_partitioned


def test_cold_replay_laws(spark, sf01):
    first = gold.cold_replay(spark, sf01)
    second = gold.cold_replay(spark, sf01)
    silver_rows = silver_jobs.dedup_events(spark, sf01).count()
    assert first.agg(F.sum("events_valid_count")).first()[0] == silver_rows
    cols = [c for c in METRICS_COLUMNS if c != "computed_at"]
    a, b = first.select(*cols), second.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rebuild_writes_every_layer_under_a_new_root(spark, sf01, scratch):
    layout = Layout(f"{scratch}/replay")
    paths = gold.rebuild_layers(spark, Tables(spark, sf01).bronze(), layout)
    assert set(paths) == {
        Layout.SILVER, Layout.QUARANTINE, Layout.GOLD_EVENTS, Layout.GOLD_BUCKETS, Layout.GOLD_PERCENTILES, Layout.GOLD_METRICS
    }
    assert all(p.startswith(f"{scratch}/replay/") for p in paths.values())
    assert spark.read.parquet(paths[Layout.QUARANTINE]).count() == silver_jobs.quarantine_events(spark, sf01).count()


def test_replay_equivalence_of_a_layer_with_itself(spark, sf01):
    m = Tables(spark, sf01).metrics()
    same = replay.layer_equivalence("m", m, m.withColumn("computed_at", F.current_timestamp()), "window_date", ("computed_at",))
    assert {(r.lost_rows, r.extra_rows, r.equivalent) for r in same.collect()} == {(0, 0, True)}
    less = replay.layer_equivalence("m", m, m.limit(10), "window_date", ()).agg(F.sum("lost_rows"), F.sum("extra_rows"))
    assert tuple(less.first()) == (m.count() - 10, 0)


def test_live_layers_against_their_replay(spark, sf01):
    found = replay.replay_equivalence(spark, sf01).collect()
    assert {r.layer for r in found} == {"silver", "gold"}
    assert all(r.live_rows - r.lost_rows == r.replayed_rows - r.extra_rows for r in found)
    assert sum(r.lost_rows for r in found) < sum(r.live_rows for r in found) / 2


def test_replay_of_a_bronze_without_valid_rows(spark, sf01, scratch):
    Tables(spark, sf01).bronze().where("qty < 0").write.parquet(f"{scratch}/bronze_events.parquet")
    assert gold.cold_replay(spark, scratch).count() == 0


def test_backfill_can_be_repeated_and_completes_a_stopped_run(spark, sf01, scratch):
    bronze = Tables(spark, sf01).bronze()
    layouts = [Layout(f"{scratch}/{name}") for name in ("whole", "stopped")]
    for layout in layouts:
        backfill.store_layers(spark, layout, Tables(spark, sf01).silver())
    assert backfill.backfill_layers(spark, layouts[0], bronze).count() > 0
    assert backfill.backfill_layers(spark, layouts[0], bronze).count() == 0
    backfill.append_missing_events(spark, layouts[1].output(Layout.SILVER), bronze)  # Gold is left stale
    backfill.backfill_layers(spark, layouts[1], bronze)
    for layout in layouts:
        silver = read_layer(spark, layout.output(Layout.SILVER))
        for name, build in backfill.GOLD_BUILDERS.items():
            want = build(silver).drop("computed_at")
            assert checks.multiset_diff(want, read_layer(spark, layout.output(name)).select(*want.columns)).where("left_copies != right_copies").count() == 0


def test_saved_and_parameterised_reports(spark, sf01, scratch):
    rows = reports.saved_sql_reports(spark, sf01).groupBy("report").agg(F.count("*").alias("n"), F.min("row").alias("row")).collect()
    assert {r.report: r.n for r in rows} == {"pipeline_health_recent": 60, "delay_trend_all": 4327, "events_volume_recent": 60}
    assert all("window_start" in r.row for r in rows)
    with open(f"{scratch}/own.sql", "w") as file:
        file.write("SELECT count(*) AS n FROM silver_events;\n")
    assert reports.run_sql_file(spark, sf01, f"{scratch}/own.sql").first().n == Tables(spark, sf01).silver().count()
    with pytest.raises(FileNotFoundError):
        reports.run_sql_file(spark, sf01, f"{scratch}/none.sql")
    custom = reports.run_report(
        spark, sf01, "SELECT count(*) AS n FROM silver_events WHERE store_id = :store", {"store": 101}
    ).first()
    assert custom.n == Tables(spark, sf01).silver().where("store_id = 101").count()
    saved = reports.run_report(spark, sf01, reports.saved_report_sql("pipeline_health_recent"))
    job = serving_jobs.recent_health(spark, sf01)
    assert saved.exceptAll(job).count() == 0 and job.exceptAll(saved).count() == 0


def test_dashboard_refresh(spark, sf01):
    refresh = serving_jobs.dashboard_refresh(spark, sf01)
    kpi = refresh.kpi.collect()
    assert len(kpi) == 1
    latest = serving_jobs.latest_kpi(spark, sf01).first()
    assert kpi[0].window_start == latest.window_start
    assert refresh.trend.count() == serving_jobs.metrics_trend(spark, sf01).count()
    assert refresh.recent.count() == 100


    loaded = refresh.load()
    assert loaded.kpi == kpi[0] and len(loaded.trend) == refresh.trend.count() and len(loaded.recent) == 100


def test_dashboard_on_an_empty_table_says_so(spark, sf01, caplog):
    from lakepulse.operators import health

    loaded = health.dashboard_refresh(Tables(spark, sf01).metrics().limit(0)).load()
    assert (loaded.kpi, loaded.trend, loaded.recent) == (None, [], [])
    assert "empty" in caplog.text


def test_lookbacks_on_a_layout_skip_old_dates(spark, sf01, scratch, capsys):
    layout = Layout(f"{scratch}/lake")
    metrics = Tables(spark, sf01).metrics().where(F.col("window_date") == F.to_date("window_start"))
    write_partitioned(metrics, layout.output(Layout.GOLD_METRICS), "window_date", mode="errorifexists")
    for job in (serving_jobs.metrics_trend, serving_jobs.recent_metrics, serving_jobs.trend_series):
        recent = job(spark, layout)
        recent.explain("formatted")
        filters = [line for line in capsys.readouterr().out.splitlines() if "PartitionFilters" in line]
        assert filters and all("window_date" in f and ">=" in f for f in filters)
        assert 0 < recent.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_sales_match_expected_sql(spark, data_dir, folder):
    from .conftest import duck_for

    key = lambda r: tuple(map(str, r[:3]))
    found = sorted(map(tuple, gold.daily_sales(spark, f"{data_dir}/{folder}").collect()), key=key)
    wanted = sorted(duck_for(f"{data_dir}/{folder}").sql(gold.DAILY_SALES_SQL).fetchall(), key=key)
    assert len(found) == len(wanted) > 0
    for f, w in zip(found, wanted):
        assert f[:5] + f[6:] == w[:5] + w[6:] and f[5] == pytest.approx(w[5])


def test_repair_removes_copies_and_corrects_gold(spark, sf01, scratch):
    layout = Layout(f"{scratch}/lake")
    silver = Tables(spark, sf01).silver()
    # Made up for the test: one date without any copy, which must keep its files.
    noon = F.lit("2024-01-01 12:00:00").cast("timestamp")
    single = silver.limit(1).withColumns({"event_id": F.lit("alone"), "event_ts": noon, "event_date": F.to_date(noon)})
    backfill.store_layers(spark, layout, silver.unionByName(single))
    files = lambda: {r[0] for r in read_layer(spark, layout.output(Layout.SILVER)).select(F.input_file_name()).distinct().collect()}
    before = files()
    repaired = backfill.repair_silver(spark, layout)
    pairs = silver.unionByName(single).select("event_id", "dedup_comp_key").distinct().count()
    assert repaired.count() == repaired.select("event_id", "dedup_comp_key").distinct().count() == pairs
    assert repaired.exceptAll(silver.unionByName(single).select(*repaired.columns)).count() == 0
    kept = files()
    assert {f for f in before if "2024-01-01" in f} <= kept
    counted = read_layer(spark, layout.output(Layout.GOLD_EVENTS)).agg(F.sum("events_count")).first()[0]
    assert counted == pairs
    backfill.repair_silver(spark, layout)
    assert files() == kept


def test_lookback_with_explicit_clock_and_partition_bound(spark, sf01):
    m = Tables(spark, sf01).metrics()
    as_of = dt.datetime(2025, 2, 3, 12, 0)
    plain = serving.lookback_filter(m, 1, as_of)
    pruned = serving.lookback_filter(m, 1, as_of, prune_partitions=True)
    consistent = m.where(F.col("window_date") == F.to_date("window_start"))
    assert plain.where(F.col("window_start") < F.lit(as_of - dt.timedelta(days=1))).count() == 0
    assert pruned.count() == serving.lookback_filter(consistent, 1, as_of).count()


def test_freshness_with_a_fixed_clock(spark, sf01):
    as_of = dt.datetime(2030, 1, 1)
    rows = serving_jobs.freshness_status(spark, sf01, as_of=as_of)
    assert rows.where(F.col("freshness_status") != "Critical").where(F.col("freshness_gap_sec").isNotNull()).count() == 0


def test_backfill_is_idempotent_and_never_rewrites(spark, sf01, scratch):
    from lakepulse.plans.backfill import append_missing_events
    from lakepulse.schemas import SILVER_COLUMNS
    from lakepulse.sources.layers import write_partitioned

    path = f"{scratch}/silver"
    t = Tables(spark, sf01)
    write_partitioned(t.silver(), path, "event_date", mode="errorifexists")
    import glob

    before_files = set(glob.glob(f"{path}/**/*.parquet", recursive=True))
    append_missing_events(spark, path, t.bronze())
    once = spark.read.parquet(path).count()
    append_missing_events(spark, path, t.bronze())
    twice = spark.read.parquet(path).select(*SILVER_COLUMNS)
    assert twice.count() == once
    after_files = set(glob.glob(f"{path}/**/*.parquet", recursive=True))
    assert before_files <= after_files
    assert t.silver().select(*SILVER_COLUMNS).exceptAll(twice).count() == 0


def test_backfilled_rows_are_not_shuffled_again_for_the_append(spark, sf01, scratch, monkeypatch):
    path, context, find = f"{scratch}/silver", spark.sparkContext, backfill._missing_events
    write_partitioned(Tables(spark, sf01).silver(), path, "event_date", mode="errorifexists")

    def found(*args):
        rows = find(*args)
        context.setJobGroup("append-backfill", "")
        return rows

    monkeypatch.setattr(backfill, "_missing_events", found)
    try:
        added = backfill.append_missing_events(spark, path, Tables(spark, sf01).bronze())
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    jobs = [context.statusTracker().getJobInfo(job) for job in context.statusTracker().getJobIdsForGroup("append-backfill")]
    assert jobs and all(len(job.stageIds) == 1 for job in jobs)
    assert spark.read.parquet(path).count() == Tables(spark, sf01).silver().count() + added.count()


def test_command_line_lists_and_runs_jobs(spark, sf01, capsys):
    from lakepulse.__main__ import main
    from lakepulse.plans.catalog import BATCH_JOBS

    assert main(["list"]) == 0
    assert set(capsys.readouterr().out.split()) == set(BATCH_JOBS)
    assert main(["run", "layer_row_counts", sf01, "--show", "4"]) == 0
    assert "bronze_events" in capsys.readouterr().out


def test_incidents_merge_across_midnight(spark):
    from lakepulse.operators import health
    from lakepulse.schemas import METRICS_SCHEMA

    def row(ts, p95, copies=1):
        end = ts + dt.timedelta(minutes=1)
        latest = end - dt.timedelta(seconds=1)
        return [(ts, end, 5, 10.0, p95, latest, end, ts.date())] * copies

    day = dt.datetime(2025, 1, 1, 23, 58)
    # Made-up metrics: 23:58-00:01 slow (one copy critical), 00:02 healthy, 00:03 slow again.
    rows = (
        row(day, 400) + row(day + dt.timedelta(minutes=1), 950, copies=2) + row(day + dt.timedelta(minutes=2), 400)
        + row(day + dt.timedelta(minutes=3), 300) + row(day + dt.timedelta(minutes=4), 10)
        + row(day + dt.timedelta(minutes=5), 500)
    )
    metrics = spark.createDataFrame(rows, METRICS_SCHEMA)
    got = sorted(
        (r.incident_start.strftime("%d %H:%M"), r.minutes, r.level, r.max_p95_delay_sec)
        for r in health.alert_incidents(metrics).collect()
    )
    assert got == [("01 23:58", 4, "error", 950), ("02 00:03", 1, "warning", 500)]


def test_gaps_across_midnight_and_repeated_windows(spark):
    from lakepulse.operators import checks
    from lakepulse.schemas import METRICS_SCHEMA

    def row(ts):
        end = ts + dt.timedelta(minutes=1)
        return (ts, end, 1, 1.0, 1, ts, end, ts.date())

    t = dt.datetime(2025, 1, 1, 23, 50)
    # Made-up windows: 23:50, 23:51 (twice), then 00:30 and 00:31 the next day, then 03:00.
    starts = [t, t + dt.timedelta(minutes=1), t + dt.timedelta(minutes=1), t + dt.timedelta(minutes=40),
              t + dt.timedelta(minutes=41), t + dt.timedelta(hours=3, minutes=10)]
    metrics = spark.createDataFrame([row(s) for s in starts], METRICS_SCHEMA)
    gaps = sorted((g.gap_start.strftime("%d %H:%M"), g.gap_end.strftime("%d %H:%M"), g.missing_minutes)
                  for g in checks.metrics_gaps(metrics, min_minutes=1).collect())
    assert gaps == [("01 23:52", "02 00:30", 38), ("02 00:32", "02 03:00", 148)]
    inv = {r.check: r.violations for r in checks.metrics_invariants(metrics).collect()}
    assert inv["gap"] == 2 and inv["duplicate_window"] == 2 and inv["window_length"] == 0


def test_backfill_refuses_a_streaming_sink(spark, scratch):
    import pytest

    from lakepulse.plans.backfill import append_missing_events

    path = f"{scratch}/sink"
    spark.createDataFrame([(1,)], "x int").write.parquet(path)
    import os

    os.makedirs(f"{path}/_spark_metadata")
    with pytest.raises(RuntimeError, match="streaming sink"):
        append_missing_events(spark, path, spark.createDataFrame([], "x int"))


def test_silver_schema_check(spark, sf01):
    from pyspark.sql import types as T

    from lakepulse.operators import checks

    rows = serving_jobs.silver_schema_check(spark, sf01).collect()
    assert len(rows) == 17 and all(r.ok for r in rows)
    stored = Tables(spark, sf01).silver().schema
    drifted = T.StructType(
        [f if f.name != "qty" else T.StructField("qty", T.LongType()) for f in stored.fields if f.name != "sku"]
        + [T.StructField("promo_code", T.StringType())]
    )
    got = {r.column_name: (r.expected_type, r.actual_type, r.ok) for r in checks.silver_schema_check(spark, drifted).collect()}
    assert got["sku"] == ("string", None, False)
    assert got["qty"] == ("int", "bigint", False)
    assert got["promo_code"] == (None, "string", False)
    assert sum(1 for v in got.values() if v[2]) == 15
