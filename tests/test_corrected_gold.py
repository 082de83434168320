"""Late rows, silent stores and long-period percentiles against plain-Python versions of their rules."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from lakepulse.operators import rollup, windows
from lakepulse.plans.streams import read_sink
from lakepulse.sources.layers import Layout, layer_stream
from lakepulse.streaming.corrected import CorrectedGold
from lakepulse.streaming.silence import silence_alarms
from lakepulse.streaming.sinks import REPLAY_TRIGGER, await_all, start_sink

SILVER = "event_id int, event_ts timestamp, processing_delay_sec long, event_date date"
START = dt.datetime(2025, 3, 3, 23, 50)


def silver(spark, minutes):
    """Made-up Silver rows, one per given minute after the start."""
    times = [START + dt.timedelta(minutes=m) for m in minutes]
    return spark.createDataFrame([(k, t, 7 * k % 50, t.date()) for k, t in enumerate(times)], SILVER)


ROUNDS = [[0, 1, 2, 2], [5, 30, 0], [1, 29, 31, 27], [3, 3, 40, 28], [3, 90], []]


def test_corrected_minutes_equal_a_batch_rebuild(spark, scratch):
    gold, seen, late, latest = CorrectedGold(spark, f"{scratch}/gold", silver(spark, []).schema), [], {}, []
    for batch, minutes in enumerate(ROUNDS):
        gold.write_batch(silver(spark, minutes), batch)
        for m in minutes:
            if batch >= 2 and m + 1 <= latest[batch - 2] - 2:
                late[m] = late.get(m, 0) + 1
        seen.append(silver(spark, minutes))
        latest.append(max([*minutes, *latest[-1:]]))
        closed = F.col("window_end") <= F.lit(START + dt.timedelta(minutes=latest[-1] - 2))
        so_far = seen[0]
        for rows in seen[1:]:
            so_far = so_far.unionAll(rows)
        want = windows.pipeline_metrics_per_minute(so_far, exact_p95=True).where(closed).drop("computed_at")
        got = gold.metrics.read()
        assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
        assert {r.window_start: r.late_rows for r in got.where("late_rows > 0").collect()} == {START + dt.timedelta(minutes=m): n for m, n in late.items()}
    assert sum(late.values()) > 2
    assert gold.late.read().count() == sum(late.values())


def test_a_repeated_batch_counts_once(spark, scratch, monkeypatch):
    gold = CorrectedGold(spark, f"{scratch}/gold", silver(spark, []).schema)
    for batch, minutes in enumerate(ROUNDS[:3]):
        gold.write_batch(silver(spark, minutes), batch)

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as broken:  # stops between the summary and the metrics
        broken.setattr(gold.metrics, "replace", stop)
        with pytest.raises(OSError):
            gold.write_batch(silver(spark, ROUNDS[3]), 3)
    for _ in range(2):
        gold.write_batch(silver(spark, ROUNDS[3]), 3)
    gold.write_batch(silver(spark, [100]), 4)
    assert gold.metrics.read().agg(F.sum("events_valid_count")).first()[0] == sum(map(len, ROUNDS[:4]))
    assert gold.late.read().count() == gold.metrics.read().agg(F.sum("late_rows")).first()[0]


def test_a_batch_holds_its_counts_and_not_its_rows(spark, scratch, monkeypatch):
    held, frame = [], type(spark.range(0))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: held.append(df.count()) or persist(df, *level))
    gold = CorrectedGold(spark, f"{scratch}/gold", silver(spark, []).schema)
    gold.write_batch(silver(spark, [0] * 400), 0)
    assert held == [50]  # one for every delay within the minute


def expected_alarms(rows, allowed):
    end, found = max(t for _, t in rows), set()
    for store in {s for s, _ in rows if s is not None}:
        times = sorted({t for s, t in rows if s == store})
        found |= {(store, a) for a, b in zip(times, [*times[1:], end]) if b - a > allowed}
    return found


def test_each_silence_raises_one_alarm_also_across_restarts(spark, scratch):
    rng, minute = random.Random(4), dt.timedelta(minutes=1)
    start = dt.datetime(2025, 3, 3)
    rows = [(rng.choice([1, 1, 1, 2, 3, None]), start + rng.randrange(2000) * minute) for _ in range(250)]
    rows += [(9, start), (9, start + 120 * minute), (9, start + 241 * minute), (9, start + 241 * minute), (None, start + 2500 * minute)]
    rows.sort(key=lambda r: r[1])
    layout, schema = Layout(f"{scratch}/out"), "store_id int, _ingest_ts timestamp"
    for number, upto in enumerate(range(300, 2701, 300)):
        part = [r for r in rows if (upto - 300) * minute <= r[1] - start < upto * minute]
        spark.createDataFrame(part, schema).coalesce(2).write.parquet(f"{scratch}/in/round={number}")
        if number % 3 == 2:  # three micro-batches at a time, then a restart
            alarms = silence_alarms(layer_stream(spark, f"{scratch}/in", spark.createDataFrame([], schema).schema, 2), 120)
            await_all([start_sink(alarms, layout, "alarms", trigger=REPLAY_TRIGGER)])
    found = read_sink(spark, layout.output("alarms"), alarms.schema).collect()
    want = expected_alarms(rows, 120 * minute)
    assert len(found) == len(want) > 10 and {(r.store_id, r.silent_since) for r in found} == want
    assert all(r.alarm_at - r.silent_since == 120 * minute for r in found)


def test_long_periods_stay_within_the_rank_error(spark):
    rows = spark.range(60_000).selectExpr(
        "timestamp '2025-03-03 22:00:00' + make_interval(0, 0, 0, 0, 0, 0, id % 14400) AS event_ts",
        "CAST(CASE WHEN id % 7 = 0 THEN -5 ELSE pow(hash(id) % 1000, 2) END AS bigint) AS processing_delay_sec",
    )
    got = {(r.grain, r.period_start): r for r in rollup.delay_percentiles(rollup.delay_summaries(rows)).collect()}
    assert len(got) == 4 + 2
    for (grain, start), r in got.items():
        delays = sorted(d for (d,) in rows.where(F.date_trunc(grain, "event_ts") == F.lit(start)).select("processing_delay_sec").collect())
        n = len(delays)
        assert r.events_count == n and r.p50_delay_sec <= r.p90_delay_sec <= r.p99_delay_sec
        for q, value in ((0.5, r.p50_delay_sec), (0.9, r.p90_delay_sec), (0.99, r.p99_delay_sec)):
            rank, slack = math.ceil(q * n), math.ceil(n / 100)
            assert value in delays[max(0, rank - 1 - slack): rank + slack]
