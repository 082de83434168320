"""Streaming semantics on a scripted file order: one file per micro-batch, availableNow.

Batches (ids and event times on 2024-01-01; all rows made up for the test):
  0: a 10:00:00, a 10:00:00   duplicate within a batch
  1: b 11:00:00               advances the watermark
  2: c 10:01:00               old but accepted: the late-row cutoff trails by one batch
  3: d 10:02:00, a 11:00:30   d is late; a returns after its bounded state expired
  4: e 12:00:00               closes earlier windows; its own stays open

Every row and landed line in this module is made up for the tests.
"""

import datetime as dt
import threading
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lakepulse.plans import streams as S
from lakepulse.sources.layers import Layout
from lakepulse.streaming.progress import ProgressLog
from lakepulse.streaming.sinks import await_any

SCRIPT = [
    [("a", "10:00:00"), ("a", "10:00:00")],
    [("b", "11:00:00")],
    [("c", "10:01:00")],
    [("d", "10:02:00"), ("a", "11:00:30")],
    [("e", "12:00:00")],
]


def _ts(hms: str) -> dt.datetime:
    return dt.datetime.combine(dt.date(2024, 1, 1), dt.time.fromisoformat(hms))


@pytest.fixture
def scripted(spark, scratch):
    folder = f"{scratch}/input"
    for k, batch in enumerate(SCRIPT):
        rows = [(eid, _ts(t), _ts(t) + dt.timedelta(seconds=k), 0, "lt_5s") for eid, t in batch]
        df = spark.createDataFrame(
            rows, "event_id string, event_ts timestamp, _ingest_ts timestamp, processing_delay_sec long, delay_bucket string"
        )
        df.coalesce(1).write.parquet(f"{folder}/round={k:05d}")
    return folder


def _progress(spark, log):
    rows = log.frame().orderBy("batch_id").collect()
    return sum(r.rows_dropped_late for r in rows), rows[-1].state_rows


def test_unbounded_dedup(spark, scripted, scratch):
    kept, q = S.run_dedup_stream(spark, scripted, Layout(f"{scratch}/out"), bounded=False)
    got = sorted((r.event_id, r.event_ts.strftime("%H:%M:%S")) for r in kept.collect())
    assert got == [("a", "10:00:00"), ("b", "11:00:00"), ("c", "10:01:00"), ("e", "12:00:00")]
    assert _progress(spark, q) == (1, 4)


@pytest.mark.parametrize("bounded", [True, False])
def test_dedup_state_is_split_by_stored_rows_and_kept_on_disk(spark, scripted, scratch, bounded):
    layout, key = Layout(f"{scratch}/out"), "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    S.run_dedup_stream(spark, scripted, layout, bounded=bounded)
    state = Path(layout.checkpoint("dedup_bounded" if bounded else "dedup_unbounded")) / "state/0"
    assert [p.name for p in state.iterdir() if p.name.isdigit()] == ["0"]
    assert list(state.rglob("*.changelog")) and not list(state.rglob("*.delta"))
    assert spark.conf.get(key, None) == before


@pytest.mark.parametrize("bounded", [True, False])
def test_uncounted_state_remembers_the_same_events(spark, scripted, scratch, bounded):
    ids, state = [], []
    for counted in (True, False):
        kept, log = S.run_dedup_stream(spark, scripted, Layout(f"{scratch}/{counted}"), bounded=bounded, count_state=counted)
        ids.append(sorted(r.event_id for r in kept.collect()))
        state.append(log.frame().agg(F.max("state_rows")).first()[0])
    assert ids[0] == ids[1] and state[0] > 0 == state[1]


def test_progress_outlasts_what_spark_keeps(spark, scratch):
    key = "spark.sql.streaming.numRecentProgressUpdates"
    before = spark.conf.get(key)
    for k in range(12):  # made-up events, one file and so one batch each
        rows = spark.range(k + 1).selectExpr(f"concat('{k}-', id) AS event_id", f"timestamp '2025-01-01 00:00:00' + make_interval(0,0,0,0,0,{k}) AS event_ts")
        rows.withColumn("_ingest_ts", F.col("event_ts")).coalesce(1).write.parquet(f"{scratch}/in/round={k:05d}")
    spark.conf.set(key, "5")
    try:
        kept, log = S.run_dedup_stream(spark, f"{scratch}/in", Layout(f"{scratch}/out"), partitions=1)
    finally:
        spark.conf.set(key, before)
    found = log.frame().where("rows_read > 0").agg(F.count("*"), F.sum("rows_read"), F.sum("rows_written")).first()
    assert tuple(found) == (12, 78, kept.count()) and kept.count() == 78


def test_a_batch_without_news_is_an_error(spark):
    log = ProgressLog(spark)
    progress = lambda batch: SimpleNamespace(progress={"runId": "r", "name": "q", "batchId": batch, "numInputRows": 1})
    for batch in (3, 4, 6):  # made-up news of a query that was restarted at its fourth batch
        log.onQueryProgress(progress(batch))
    with pytest.raises(RuntimeError, match=r"batches \[5\]"):
        log.frame()
    log.onQueryProgress(progress(5))
    assert log.frame().count() == 4


def test_bounded_dedup(spark, scripted, scratch):
    kept, q = S.run_dedup_stream(spark, scripted, Layout(f"{scratch}/out"), bounded=True)
    got = sorted((r.event_id, r.event_ts.strftime("%H:%M:%S")) for r in kept.collect())
    assert got == [
        ("a", "10:00:00"),
        ("a", "11:00:30"),
        ("b", "11:00:00"),
        ("c", "10:01:00"),
        ("e", "12:00:00"),
    ]
    late, state = _progress(spark, q)
    assert (late, state) == (1, 1)


def test_count_per_minute_emits_closed_windows_once(spark, scripted, scratch):
    layout = Layout(f"{scratch}/out")
    out = S.run_gold(spark, scripted, layout, (Layout.GOLD_EVENTS,), max_files_per_trigger=1)[Layout.GOLD_EVENTS]
    got = sorted((r.window_start.strftime("%H:%M"), r.events_count) for r in out.collect())
    assert got == [("10:00", 2), ("10:01", 1), ("11:00", 2)]
    # A restart with nothing new emits nothing twice.
    again = S.run_gold(spark, scripted, layout, (Layout.GOLD_EVENTS,), max_files_per_trigger=1)[Layout.GOLD_EVENTS]
    assert again.count() == 3


def test_gold_refuses_to_start_on_empty_silver(spark, scratch):
    with pytest.raises(RuntimeError):
        S.run_gold(spark, f"{scratch}/nothing-here", Layout(f"{scratch}/out"))


def test_bronze_restart_neither_loses_nor_repeats(spark, scratch):
    landing = f"{scratch}/landing"
    layout = Layout(f"{scratch}/out")
    rows = [
        ("f1", 1, dt.datetime(2025, 3, 5, 1), '{"event_id": "1", "qty": 1}'),
        ("f1", 2, dt.datetime(2025, 3, 5, 1), "   "),
        ("f2", 1, dt.datetime(2025, 3, 5, 2), '{"event_id": "2"'),
    ]
    schema = "source_file string, line_no int, arrived_at timestamp, line string"
    spark.createDataFrame(rows[:2], schema).coalesce(1).write.parquet(f"{landing}/round=00000")
    first = S.run_bronze_ingest(spark, landing, layout).collect()
    spark.createDataFrame(rows[2:], schema).coalesce(1).write.parquet(f"{landing}/round=00001")
    both = S.run_bronze_ingest(spark, landing, layout).collect()
    assert len(first) == 1 and len(both) == 2
    assert sorted(((r.event_id or ""), r.qty or 0) for r in both) == [("", 0), ("1", 1)]
    second = [r for r in both if r.event_id is None][0]
    assert second._ingest_ts >= first[0]._ingest_ts


def test_silver_stream_splits_and_dedups(spark, scratch):
    source = f"{scratch}/bronze"
    rows = [
        ("x", _ts("10:00:00"), 101, "S", 1, 2.0, "web", _ts("10:00:03"), "f1"),
        ("x", _ts("10:00:00"), 101, "S", 1, 2.0, "web", _ts("10:00:09"), "f2"),
        ("y", _ts("10:00:01"), 101, "S", 1, 2.0, None, _ts("10:00:04"), "f1"),
        ("", _ts("10:00:02"), 101, "S", 1, 2.0, "store", _ts("10:00:04"), "f1"),
    ]
    from lakepulse.schemas import BRONZE_SCHEMA

    spark.createDataFrame(rows, BRONZE_SCHEMA).coalesce(1).write.parquet(source)
    silver, bad, _ = S.run_silver(spark, source, Layout(f"{scratch}/out"))
    assert sorted(r.event_id for r in silver.collect()) == ["", "x"]
    assert [list(r.reject_reasons) for r in bad.collect()] == [["channel_invalid"]]
    assert silver.where(F.col("event_id") == "x").first().processing_delay_sec in (3, 9)


def test_sink_refuses_half_a_pair(spark, scripted, scratch):
    import shutil

    layout = Layout(f"{scratch}/out")
    S.run_dedup_stream(spark, scripted, layout, bounded=True)
    # Drop the checkpoint this test created; the output alone must not be appended to.
    shutil.rmtree(layout.checkpoint("dedup_bounded"))
    with pytest.raises(RuntimeError, match="kept or reset together"):
        S.run_dedup_stream(spark, scripted, layout, bounded=True)


def test_all_layers_start_together_and_end_with_any_of_them(spark, scratch):
    landing = f"{scratch}/landing"
    schema = "source_file string, line_no int, arrived_at timestamp, line string"
    spark.createDataFrame([("f1", 1, dt.datetime(2025, 3, 5), '{"event_id": "1"}')], schema).write.parquet(landing)
    layout = Layout(f"{scratch}/live")
    queries = S.start_layers(spark, S.landed_table_stream(spark, landing), layout, {"processingTime": "1 second"}, {"processingTime": "1 second"})
    try:
        assert len(queries) == 7 and all(q.isActive for q in queries)
        queries[0].processAllAvailable()
        spark.streams.resetTerminated()  # forget the queries of other tests
        stopper = threading.Timer(1, queries[3].stop)
        stopper.start()
        await_any(queries)
        stopper.join()
        assert not any(q.isActive for q in queries)
    finally:
        for q in queries:
            q.stop()
    assert spark.read.parquet(layout.output(Layout.BRONZE)).count() == 1


@pytest.mark.parametrize("bounded", [False, True])
def test_presplit_dedup_on_the_script(spark, scripted, scratch, bounded):
    plain, _ = S.run_dedup_stream(spark, scripted, Layout(f"{scratch}/plain"), bounded=bounded)
    split, _ = S.run_dedup_stream(spark, scripted, Layout(f"{scratch}/split"), bounded=bounded, presplit_buckets=4)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, split.collect()))


def test_a_hot_key_is_reduced_before_it_is_gathered(spark):
    from lakepulse.operators.dedup import without_hot_repeats

    rows = [("hot" if i % 3 else f"id{i}", _ts("10:00:00") + dt.timedelta(seconds=i % 50), i) for i in range(3000)] + [(None, None, 1), ("twice", None, 1), ("twice", None, 2)]
    kept = without_hot_repeats(spark.createDataFrame(rows, "event_id string, event_ts timestamp, n int").repartition(4)).collect()
    hot = [r for r in kept if r.event_id == "hot"]
    assert len(hot) <= 4 and all(r.event_ts == _ts("10:00:49") for r in hot)
    assert {r.event_id for r in kept} == {r[0] for r in rows} and len(kept) - len(hot) == 1003


def test_presplit_spreads_a_hot_key(spark, scratch):
    folder = f"{scratch}/hot"
    rows = [("", _ts("10:00:00") + dt.timedelta(seconds=i % 50), _ts("10:01:00"), 0, "lt_5s") for i in range(2000)]
    spark.createDataFrame(
        rows, "event_id string, event_ts timestamp, _ingest_ts timestamp, processing_delay_sec long, delay_bucket string"
    ).repartition(8).write.parquet(folder)
    kept, q = S.run_dedup_stream(spark, folder, Layout(f"{scratch}/out"), bounded=True, presplit_buckets=8)
    assert kept.count() == 1
    # The first stage keeps at most one row per bucket: the final stage sees at most 8.
    updated = q.frame().where("rows_read > 0").first().state_rows_updated
    assert 2 <= updated <= 16


def test_batch_jobs_run_on_a_live_layout(spark, scratch):
    import os

    from lakepulse.plans import gold, landing, serving, silver
    from lakepulse.plans.tables import Tables

    folder = f"{scratch}/landing"
    os.makedirs(folder)
    lines = [
        '{"event_id": "%d", "event_ts": "2025-03-05T10:%02d:05Z", "store_id": 101, "sku": "S", "qty": 1, '
        '"price": 2.5, "channel": "web"}' % (i, i % 60)
        for i in range(120)
    ]
    # Made-up gateway files: the second repeats one event and ends with a cut-off line.
    with open(f"{folder}/events_1.json", "w") as fh:
        fh.write("\n".join(lines[:100]) + "\n")
    with open(f"{folder}/events_2.json", "w") as fh:
        fh.write("\n".join(lines[100:] + [lines[0], '{"event_id": "x", "ev']) + "\n")
    layout = Layout(f"{scratch}/live", landing=folder)
    S.run_end_to_end(spark, folder, layout, landed_as_table=False)
    counts = {r.layer: r.rows for r in gold.layer_row_counts(spark, layout).collect()}
    assert counts == {"landed_lines": 122, "bronze_events": 122, "silver_events": 120, "minute_metrics": 57}
    audit = {r.source_file.rsplit("/", 1)[-1]: r for r in landing.landed_file_audit(spark, layout).collect()}
    assert audit["events_2.json"].truncated_tail and audit["events_2.json"].records == 21
    assert not audit["events_1.json"].truncated_tail and audit["events_1.json"].lines == 100
    assert Tables(spark, layout).landed().where("line_no = 100").count() == 1
    assert silver.duplicate_report(spark, layout).first().copies == 2
    assert serving.latest_kpi(spark, layout).count() == 1


def test_line_numbers_follow_file_order_across_splits(spark, scratch):
    import os

    from lakepulse.sources.landed import read_landed_lines

    folder = f"{scratch}/landing"
    os.makedirs(folder)
    # Made-up file of 20,000 numbered lines, read in several splits.
    with open(f"{folder}/big.json", "w") as fh:
        fh.write("\n".join('{"event_id": "%d"}' % i for i in range(1, 20001)) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        rows = read_landed_lines(spark, folder).select("line_no", "line").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 20000
    assert all(r.line == '{"event_id": "%d"}' % r.line_no for r in rows)
