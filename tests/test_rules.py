"""Edge rows for parsing, validation, fingerprints, delays, buckets, statuses and percentiles.

All input rows are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lakepulse.functions.fingerprint import content_fingerprint
from lakepulse.functions.rounding import round_report
from lakepulse.functions.status import freshness_status, latency_status
from lakepulse.functions.times import elapsed_seconds_clamped, parse_event_time, whole_seconds_between
from lakepulse.operators import dedup, enrich, quality, windows
from lakepulse.operators.landing import event_ts_form, raw_parse_keep_corrupt

BASE = {
    "event_id": "v1",
    "event_ts": "2024-01-01T10:00:00+00:00",
    "store_id": 101,
    "sku": "SKU001",
    "qty": 2,
    "price": 19.99,
    "channel": "web",
}


def line(**changes) -> str:
    row = dict(BASE)
    for key, value in changes.items():
        if value is ...:
            row.pop(key)
        else:
            row[key] = value
    return json.dumps(row)


# (case, landed line, expected: True valid, else the reject reasons)
CASES = [
    ("base", line(), True),
    ("mobile", line(channel="mobile"), True),
    ("extra field", line(promo_code="X1"), True),
    ("space timestamp", line(event_ts="2024-01-01 10:00:00"), True),
    ("empty id", line(event_id=""), True),
    ("empty sku", line(sku=""), True),
    ("null id", line(event_id=None), ["event_id_null"]),
    ("missing ts", line(event_ts=...), ["event_ts_null"]),
    ("null store", line(store_id=None), ["store_id_null"]),
    ("null sku", line(sku=None), ["sku_null"]),
    ("null qty", line(qty=None), ["qty_null"]),
    ("null price", line(price=None), ["price_null"]),
    ("zero qty", line(qty=0), ["qty_not_positive"]),
    ("negative price", line(price=-1.0), ["price_not_positive"]),
    ("fax", line(channel="fax"), ["channel_invalid"]),
    ("upper WEB", line(channel="WEB"), ["channel_invalid"]),
    ("padded web", line(channel=" web"), ["channel_invalid"]),
    ("qty as text", line(qty="two"), ["qty_null"]),
    ("qty fraction", line(qty=1.5), ["qty_null"]),
    ("price as text", line(price="19.99"), ["price_null"]),
    ("null channel", line(channel=None), ["channel_invalid"]),
    ("junk ts", line(event_ts="junk"), ["event_ts_null"]),
    ("T without offset", line(event_ts="2024-01-01T10:00:00"), ["event_ts_null"]),
    ("February 30", line(event_ts="2024-02-30 10:00:00"), ["event_ts_null"]),
    (
        "bare NaN, which is not JSON",
        line().replace("19.99", "NaN"),
        ["event_id_null", "event_ts_null", "store_id_null", "sku_null", "qty_null", "price_null", "channel_invalid"],
    ),
    (
        "not json",
        "<html>502</html>",
        ["event_id_null", "event_ts_null", "store_id_null", "sku_null", "qty_null", "price_null", "channel_invalid"],
    ),
    (
        "cut short",
        line()[:40],
        ["event_id_null", "event_ts_null", "store_id_null", "sku_null", "qty_null", "price_null", "channel_invalid"],
    ),
]


def test_fingerprint_example(spark):
    df = spark.createDataFrame(
        [(101, "SKU001", "web", dt.datetime(2024, 1, 1, 10, 0, 0), 19.99, 2)],
        "store_id int, sku string, channel string, event_ts timestamp, price double, qty int",
    )
    assert df.select(content_fingerprint()).first()[0] == (
        "df3a3f778e4a2d476fc1b2cd2a8147fd5b2a7125380d81e169e0b717f3a1c455"
    )


def test_fingerprint_texts(spark):
    df = spark.createDataFrame(
        [(1e7, dt.datetime(2024, 1, 1, 10, 0, 0, 100000), float("nan"), 5.0)],
        "big double, ts timestamp, nan double, whole double",
    )
    row = df.select(
        F.col("big").cast("string"), F.col("ts").cast("string"), F.col("nan").cast("string"), F.col("whole").cast("string")
    ).first()
    assert tuple(row) == ("1.0E7", "2024-01-01 10:00:00.1", "NaN", "5.0")


@pytest.mark.parametrize(
    "delay,bucket",
    [(-1, "lt_5s"), (0, "lt_5s"), (4, "lt_5s"), (5, "5_30s"), (29, "5_30s"), (30, "30_120s"), (119, "30_120s"),
     (120, "gte_120s"), (None, "gte_120s")],
)
def test_delay_bucket_edges(spark, delay, bucket):
    df = spark.createDataFrame([(delay,)], "d long")
    assert df.select(enrich.delay_bucket(F.col("d"))).first()[0] == bucket


@pytest.mark.parametrize(
    "gap,label", [(None, "Unknown"), (0, "Healthy"), (9, "Healthy"), (10, "Warning"), (29, "Warning"), (30, "Critical")]
)
def test_freshness_edges(spark, gap, label):
    assert spark.createDataFrame([(gap,)], "g long").select(freshness_status(F.col("g"))).first()[0] == label


@pytest.mark.parametrize(
    "p95,label", [(None, "Unknown"), (299, "Healthy"), (300, "Warning"), (899, "Warning"), (900, "Critical")]
)
def test_latency_edges(spark, p95, label):
    assert spark.createDataFrame([(p95,)], "p long").select(latency_status(F.col("p"))).first()[0] == label


def test_two_kinds_of_seconds(spark):
    a, b = dt.datetime(2024, 1, 1, 0, 0, 0, 900000), dt.datetime(2024, 1, 1, 0, 0, 1, 100000)
    df = spark.createDataFrame([(a, b), (b, a), (None, b)], "s timestamp, e timestamp")
    got = [tuple(r) for r in df.select(whole_seconds_between(F.col("s"), F.col("e")), elapsed_seconds_clamped(F.col("s"), F.col("e"))).collect()]
    assert got == [(1, 0), (-1, 0), (None, None)]


def test_percentiles_are_observed_values(spark):
    silver = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 10, 0, s), d) for s, d in zip(range(4), [1, 2, 3, 4])],
        "event_ts timestamp, processing_delay_sec long",
    )
    exact = windows.exact_delay_percentiles_per_minute(silver).first()
    approx = windows.latency_percentiles_per_minute(silver).first()
    assert (exact.n, exact.p50_delay_sec, exact.p90_delay_sec) == (4, 2, 4)
    assert (approx.p50_delay_sec, approx.p90_delay_sec) == (2, 4)


def test_round_half_away_on_shortest_form(spark):
    assert spark.createDataFrame([(1.025,)], "x double").select(round_report(F.col("x"))).first()[0] == 1.03


@pytest.mark.parametrize(
    "text,form",
    [
        ('{"event_ts": "2025-03-05T00:00:39.392372+00:00"}', "iso_offset"),
        ('{"event_ts": "2025-03-05T00:00:39-05:00"}', "iso_offset"),
        ('{"event_ts": "2025-03-05T00:00:39Z"}', "iso_z"),
        ('{"event_ts": "2025-03-05 00:01:02"}', "space_no_offset"),
        ('{"event_ts": "2025-03-05 00:01:02.5"}', "space_no_offset"),
        ('{"event_ts": "2025-02-30 00:00:00"}', "unparseable"),
        ('{"event_ts": "2025-03-05"}', "unparseable"),
        ('{"event_ts": 1741132800}', "not_text"),
        ('{"event_ts": {"a": 1, "a": 2}}', "not_text"),
        ('{"event_ts": null}', "null"),
        ('{"sku": "x"}', "null"),
        ("[1, 2, 3]", "not_json"),
        ("", "not_json"),
    ],
)
def test_event_ts_forms(spark, text, form):
    assert spark.createDataFrame([(text,)], "line string").select(event_ts_form(F.col("line"))).first()[0] == form


def test_offsets_are_applied(spark):
    df = spark.createDataFrame([("2025-03-05T00:00:39-05:00",)], "t string")
    assert df.select(parse_event_time(F.col("t"))).first()[0] == dt.datetime(2025, 3, 5, 5, 0, 39)


def test_corrupt_text_kept_only_for_unclean_lines(spark):
    lines = [
        line(),
        line(qty="two"),
        line(event_ts="junk"),
        line(price=None),
        line(promo_code="X"),
        "<html>",
        line().replace("19.99", '"NaN"'),
    ]
    landed = spark.createDataFrame(
        [("f", i, dt.datetime(2025, 3, 5), text) for i, text in enumerate(lines)],
        "source_file string, line_no int, arrived_at timestamp, line string",
    )
    got = {r.line_no: r.corrupt_text for r in raw_parse_keep_corrupt(landed).collect()}
    assert {k for k, v in got.items() if v is not None} == {1, 2, 5, 6}
    assert got[1] == lines[1]


def test_dedup_keeps_earliest_arrival_then_smallest_fingerprint(spark):
    rows = [
        ("x", dt.datetime(2024, 1, 1, 10, 0), 101, "B", 1, 5.0, "web", dt.datetime(2024, 1, 1, 10, 1), "f2"),
        ("x", dt.datetime(2024, 1, 1, 10, 0), 101, "A", 1, 5.0, "web", dt.datetime(2024, 1, 1, 10, 1), "f1"),
        ("x", dt.datetime(2024, 1, 1, 10, 0), 101, "C", 1, 5.0, "web", dt.datetime(2024, 1, 1, 10, 2), "f0"),
        ("", dt.datetime(2024, 1, 1, 10, 0), 101, "D", 1, 5.0, "web", dt.datetime(2024, 1, 1, 10, 5), "f3"),
        ("X", dt.datetime(2024, 1, 1, 10, 0), 101, "E", 1, 5.0, "web", dt.datetime(2024, 1, 1, 10, 5), "f4"),
    ]
    from lakepulse.schemas import BRONZE_SCHEMA

    bronze = spark.createDataFrame(rows, BRONZE_SCHEMA)
    valid = dedup.with_fingerprint(quality.valid_events(enrich.enrich_events(bronze)))
    picked = {r.event_id: r for r in dedup.dedup_events(valid).collect()}
    assert set(picked) == {"x", "", "X"}
    fps = sorted((r.dedup_comp_key, r.sku) for r in valid.where("event_id = 'x' and _source_file != 'f0'").collect())
    assert picked["x"].sku == fps[0][1]


@pytest.mark.parametrize("line, event_id, clean", [  # deliberately odd lines, made up for the test
    ('{"event_id":"a","qty":1} {"event_id":"b"}', None, False),
    ('{"event_id":"a"} junk}', None, False),
    ("{'event_id':'a'}", None, False),
    ('[{"event_id":"a"}]', None, False),
    ('{"event_id":"a"', None, False),
    ('{"event_id":"a"}\t', "a", True),
    ('{"event_id":"a"}\r', "a", True),
    ('{"event_id":"a","device":{"price":"x"},"price":2.5}', "a", True),
    ('{"event_id":"a","price":"2.5"}', "a", False),
    ('{"event_id":"a","price":"NaN"}', "a", False),
    ('{"event_id":"a","event_ts":"2025-03-05 00:00:00\\n"}', "a", False),
])
def test_a_line_is_one_whole_object(spark, line, event_id, clean):
    from lakepulse.sources.landed import corrupt_text, parse_landed_lines

    table = spark.createDataFrame([(line,)], "line string")
    assert parse_landed_lines(table).first().event_id == event_id
    assert table.select(corrupt_text(F.col("line"))).first()[0] == (None if clean else line)


def test_small_prices_are_spelled_out(spark):
    from lakepulse.functions.fingerprint import price_text

    prices = {0.0005: "0.0005", 1.25e-7: "0.000000125", -5e-4: "-0.0005", 5.0: "5.0", 0.001: "0.001", 1.2345e7: "1.2345E7", float("nan"): "NaN"}
    found = spark.createDataFrame([(p, t) for p, t in prices.items()], "p double, t string").select(price_text(F.col("p")), "t").collect()
    assert all(a == b for a, b in found)


def test_default_clock_ignores_the_zone_of_the_driver(spark, monkeypatch):
    import time

    from lakepulse.operators.serving import default_as_of

    table = spark.sql("SELECT timestamp '2025-11-02 06:30:00' AS window_end")
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert table.select(default_as_of(table) == F.col("window_end")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
