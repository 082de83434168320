"""The landed-line parser against a plain-Python reading of the same rules, over every line
of the sf0.01 and odd landed tables (dirty: junk, cut-off lines, strings for numbers, odd times)."""

import datetime as dt
import json
import re

import duckdb
import pytest

from lakepulse.operators.landing import raw_parse_keep_corrupt
from lakepulse.plans.tables import Tables

SHAPE = re.compile(
    r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2}|Z)| \d{2}:\d{2}:\d{2}(\.\d+)?)$"
)


def _ts(text):
    if not isinstance(text, str) or not SHAPE.match(text):
        return None
    head, frac = text, ""
    m = re.match(r"^(.{19})(\.\d+)?(.*)$", text)
    head, frac, tail = m.group(1), (m.group(2) or "")[:7], m.group(3)
    try:
        value = dt.datetime.fromisoformat(head.replace(" ", "T") + frac + ("+00:00" if tail in ("", "Z") else tail))
    except ValueError:
        return None
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _int32(v):
    return v if type(v) is int and -(2**31) <= v < 2**31 else None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _parse(line):
    """(fields, corrupt) by the rules, or None for a blank line."""
    if not line.strip():
        return None
    try:
        obj = json.loads(line)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return (None,) * 7, True
    price = obj.get("price")
    typed_price = float(price) if type(price) in (int, float) else None
    fields = (
        _text(obj.get("event_id")),
        _ts(obj.get("event_ts")),
        _int32(obj.get("store_id")),
        _text(obj.get("sku")),
        _int32(obj.get("qty")),
        typed_price,
        _text(obj.get("channel")),
    )
    corrupt = (
        (obj.get("store_id") is not None and fields[2] is None)
        or (obj.get("qty") is not None and fields[4] is None)
        or (price is not None and typed_price is None)
        or (obj.get("event_ts") is not None and fields[1] is None)
    )
    return fields, corrupt


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parser_matches_python_reading(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    landed_rows = duckdb.sql(f"SELECT source_file, line_no, line FROM '{root}/landed_lines.parquet'").fetchall()
    got = {
        (r.source_file, r.line_no): (
            (r.event_id, r.event_ts, r.store_id, r.sku, r.qty, r.price, r.channel),
            r.corrupt_text is not None,
        )
        for r in raw_parse_keep_corrupt(Tables(spark, root).landed()).collect()
    }
    want = {}
    for source, line_no, line in landed_rows:
        parsed = _parse(line)
        if parsed is not None:
            want[(source, line_no)] = parsed
    assert set(got) == set(want)
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, [(k, got[k], want[k]) for k in bad[:3]]
