"""Generated Bronze tables (made up by hypothesis, with nulls, empty ids, NaN prices,
repeated ids and tied arrival times) checked against plain-Python versions of the rules."""

import datetime as dt
import hashlib
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakepulse.operators import dedup, enrich, quality
from lakepulse.schemas import BRONZE_SCHEMA

BASE = dt.datetime(2025, 3, 3, 10, 0, 0)

ids = st.sampled_from(["a", "b", "c", "", "A", None])
times = st.one_of(st.none(), st.integers(0, 7200).map(lambda s: BASE + dt.timedelta(seconds=s, microseconds=s % 7 * 100000)))
prices = st.one_of(st.none(), st.sampled_from([19.99, 5.0, 0.0, -3.5, 120.0, float("nan"), 0.5]))
qtys = st.one_of(st.none(), st.sampled_from([1, 2, 0, -1, 300]))
channels = st.one_of(st.none(), st.sampled_from(["web", "mobile", "store", "WEB", " web", "fax", ""]))
skus = st.one_of(st.none(), st.sampled_from(["SKU00001", "sku00001", "", "SKÜ1"]))
stores = st.one_of(st.none(), st.sampled_from([101, 102, 600]))
ingest = st.integers(0, 3).map(lambda k: BASE + dt.timedelta(hours=2, seconds=10 * k))
files = st.sampled_from(["f1", "f2"])

rows = st.lists(st.tuples(ids, times, stores, skus, qtys, prices, channels, ingest, files), min_size=1, max_size=25)


def _py_reasons(r):
    eid, ts, store, sku, qty, price, channel = r[:7]
    out = []
    for name, v in (("event_id", eid), ("event_ts", ts), ("store_id", store), ("sku", sku), ("qty", qty), ("price", price)):
        if v is None:
            out.append(f"{name}_null")
    if qty is not None and not qty > 0:
        out.append("qty_not_positive")
    if price is not None and not (price > 0 or math.isnan(price)):
        out.append("price_not_positive")
    if channel not in ("web", "mobile", "store"):
        out.append("channel_invalid")
    return out


def _py_text_ts(ts):
    text = ts.strftime("%Y-%m-%d %H:%M:%S")
    if ts.microsecond:
        text += "." + f"{ts.microsecond:06d}".rstrip("0")
    return text


def _py_fingerprint(r):
    eid, ts, store, sku, qty, price, channel = r[:7]
    price_text = "NaN" if math.isnan(price) else repr(price)
    parts = [str(store), sku, channel, _py_text_ts(ts), price_text, str(qty)]
    return hashlib.sha256("||".join(parts).encode("utf-8")).hexdigest()


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows)
def test_split_and_reasons_match_the_rules(spark, data):
    bronze = spark.createDataFrame(data, BRONZE_SCHEMA)
    enriched = enrich.enrich_events(bronze)
    got_valid = quality.valid_events(enriched).count()
    got_bad = sorted(tuple(r.reject_reasons) for r in quality.quarantine_events(enriched).collect())
    want = [_py_reasons(r) for r in data]
    assert got_valid == sum(1 for w in want if not w)
    assert got_bad == sorted(tuple(w) for w in want if w)


@SETTINGS
@given(rows)
def test_dedup_keeps_the_earliest_arrival_per_id(spark, data):
    bronze = spark.createDataFrame(data, BRONZE_SCHEMA)
    got = {
        r.event_id: (r._ingest_ts, r.dedup_comp_key, r._source_file)
        for r in dedup.dedup_events(quality.valid_events(enrich.enrich_events(bronze))).collect()
    }
    want = {}
    for r in data:
        if _py_reasons(r):
            continue
        key = (r[7], _py_fingerprint(r), r[8])
        if r[0] not in want or key < want[r[0]]:
            want[r[0]] = key
    assert got == want
