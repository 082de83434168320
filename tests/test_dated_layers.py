"""Layers whose dates are replaced while readers go on: replacement, compaction, repair."""

import datetime as dt
from itertools import islice

import pytest
from pyspark.sql import functions as F

from lakepulse.operators import checks
from lakepulse.plans import backfill, compaction, replacement
from lakepulse.plans.tables import LIVE_BRONZE, LIVE_METRICS, LIVE_SILVER, Tables
from lakepulse.schemas import METRICS_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from lakepulse.sources.dated import DatedLayer
from lakepulse.sources.layers import Layout, read_layer

ROW = "n int, day date"


def made(spark, *pairs):
    return spark.createDataFrame([(n, dt.date(2025, 1, day)) for n, day in pairs], ROW)


def held(layer):
    return sorted((r.day.day, r.n) for r in layer.read().collect())


@pytest.fixture
def layer(spark, scratch):
    return DatedLayer(spark, f"{scratch}/layer", "day", made(spark).schema)


def test_dates_are_replaced_extended_and_removed(spark, layer):
    assert held(layer) == []
    layer.replace(made(spark, (1, 1), (2, 2), (3, 3)))
    layer.append(made(spark, (4, 2), (5, 4)))
    assert held(layer) == [(1, 1), (2, 2), (2, 4), (3, 3), (4, 5)]
    layer.replace(made(spark, (6, 2)), gone=["day=2025-01-03", "day=2025-01-02"])
    assert held(layer) == [(1, 1), (2, 6), (4, 5)]
    assert sorted(r.n for r in read_layer(spark, layer.path).collect()) == [1, 5, 6]


def test_a_stopped_replacement_leaves_every_date_old_or_new(spark, layer):
    layer.replace(made(spark, *[(day, day) for day in range(1, 6)]))
    reader = layer.read()  # opened before the replacement, read after it
    new = layer.stage(made(spark, *[(100 + day, day) for day in range(1, 5)]))
    assert held(layer) == [(day, day) for day in range(1, 6)]
    steps = layer.switch(new, gone=layer.current())
    for done in range(1, 6):
        next(steps)
        want = [(day, 100 + day) if day <= done else (day, day) for day in range(1, 6)]
        assert held(layer) == [w for w in want if w[0] < 5 or done < 5]
    assert sorted(r.n for r in reader.collect()) == [1, 2, 3, 4, 5]
    assert len(list(layer.switch(new))) == 4 and len(held(layer)) == 4


def test_compaction_merges_small_files_and_nothing_else(spark, sf01, scratch):
    layer = DatedLayer(spark, f"{scratch}/silver", "event_date", SILVER_SCHEMA)
    silver = Tables(spark, sf01).silver().select(*SILVER_COLUMNS)
    for _ in layer.switch(layer.stage(silver.repartition(6), clustered=True)):
        pass
    sizes = layer.with_files().groupBy("event_date", "_file").agg(F.first("_bytes").alias("b")).groupBy("event_date").agg(F.sum("b")).collect()
    report = {r.event_date: r for r in compaction.compact(layer).collect()}
    assert len(report) == len(sizes) and all(r.files_after == 1 < r.files_before for r in report.values())
    assert sum(r.rows for r in report.values()) == silver.count()
    assert checks.multiset_diff(silver, layer.read()).where("left_copies != right_copies").count() == 0
    files = layer.current()
    assert all(r.files_before == r.files_after == 1 for r in compaction.compact(layer).collect()) and layer.current() == files


def test_packs_follow_the_target_size(spark):
    files = spark.createDataFrame([(1, "a", 60), (1, "b", 60), (1, "c", 60), (1, "d", 500), (1, "e", 1), (2, "a", 999)], "day int, _file string, _bytes long")
    packs = {(r.day, r._file): r._pack for r in compaction.packed_files(files, "day", 100).collect()}
    assert packs == {(1, "a"): 0, (1, "b"): 0, (1, "c"): 1, (1, "d"): 1, (1, "e"): 6, (2, "a"): 0}


def test_compaction_keeps_the_old_files_if_rows_differ(spark, layer, monkeypatch):
    layer.replace(made(spark, (1, 1)))
    layer.append(made(spark, (2, 1)))
    staged = layer.stage
    monkeypatch.setattr(layer, "stage", lambda rows, clustered: staged(rows.where("n = 1"), clustered))
    with pytest.raises(RuntimeError, match="changed while they were compacted"):
        compaction.compact(layer)
    assert held(layer) == [(1, 1), (1, 2)]


def test_live_layers_are_replaced_by_their_replay(spark, sf01, scratch):
    t = Tables(spark, sf01)
    silver = DatedLayer(spark, f"{scratch}/silver", "event_date", SILVER_SCHEMA)
    metrics = DatedLayer(spark, f"{scratch}/gold", "window_date", METRICS_SCHEMA)
    extra = t.read(LIVE_SILVER).limit(3).withColumn("event_date", F.lit("2031-01-01").cast("date"))
    silver.replace(t.read(LIVE_SILVER).unionByName(extra))
    metrics.replace(t.read(LIVE_METRICS))
    stopped = list(islice(replacement.replace_by_replay(silver, metrics, t.read(LIVE_BRONZE)), 1))
    assert len(stopped) == 1
    done = list(replacement.replace_by_replay(silver, metrics, t.read(LIVE_BRONZE)))
    assert ("silver", "event_date=2031-01-01") in done and "event_date=2031-01-01" not in silver.current()
    assert silver.read().count() == silver.read().select("event_id").distinct().count()
    assert metrics.read().agg(F.sum("events_valid_count")).first()[0] == silver.read().count()


def test_gold_dates_that_silver_no_longer_holds_go(spark, sf01, scratch):
    layout, silver = Layout(f"{scratch}/lake"), Tables(spark, sf01).silver()
    backfill.store_layers(spark, layout, silver)
    day = silver.agg(F.min("event_date")).first()[0]
    backfill.silver_layer(spark, layout).replace(silver.limit(0), gone=[f"event_date={day}"])
    backfill.rebuild_stale_gold(spark, layout)
    gold = backfill.gold_layer(spark, layout, Layout.GOLD_METRICS)
    assert f"window_date={day}" not in gold.current() and len(gold.current()) == silver.select("event_date").distinct().count() - 1


def test_misspelled_channels_are_recovered_once(spark, scratch):
    """Made-up sales: which quarantined rows come back, and which stay."""
    from lakepulse.operators import enrich, quality
    from lakepulse.schemas import BRONZE_SCHEMA

    at = lambda minute: dt.datetime(2025, 3, 3, 12, minute)
    sale = lambda i, channel, qty=1, minute=5: (i, at(0), 7, "SKU1", qty, 2.0, channel, at(minute), "file")
    valid = [sale("known", "web"), sale("other", "store")]
    bad = [
        sale("a", " Web\n"), sale("a", "WEB", minute=4), sale("", "\tstore"), sale("known", "WEB"), sale("b", "Mobile", qty=0),
        sale("c", "kiosk"), sale("d", "we b"), sale("e", None), sale(None, "Web"), sale("f", "\u00a0web"), sale("a", " Web\n"),
    ]
    layout, enriched = Layout(f"{scratch}/lake"), enrich.enrich_events(spark.createDataFrame(valid + bad, BRONZE_SCHEMA))
    backfill.store_layers(spark, layout, backfill.dedup.dedup_events(quality.valid_events(enriched)))
    quarantine = backfill.quarantine_layer(spark, layout)
    quarantine.replace(quality.quarantine_events(enriched))
    added = backfill.recover_quarantined(spark, layout).collect()
    assert sorted((r.event_id, r.channel, r._ingest_ts.minute) for r in added) == [("", "store", 5), ("a", "web", 4)]
    assert sorted(str(r.event_id) for r in quarantine.read().collect()) == ["None", "b", "c", "d", "e", "f"]
    assert backfill.gold_layer(spark, layout, Layout.GOLD_EVENTS).read().agg(F.sum("events_count")).first()[0] == 4
    assert backfill.recover_quarantined(spark, layout).count() == 0 and quarantine.read().count() == 6
