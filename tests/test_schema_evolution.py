"""New fields in landed lines: how they are read, and Bronze files of both layouts as one table."""

import glob

from lakepulse.plans.streams import run_bronze_ingest
from lakepulse.schemas import BRONZE_COLUMNS, NEW_FIELDS, WIDE_BRONZE_SCHEMA
from lakepulse.sources.landed import parse_landed_lines
from lakepulse.sources.layers import Layout, read_widened

# Made-up lines: what a gateway may send in the new fields, and what is kept of it.
LINES = [
    ('{"store_id": 1, "promo_code": "P1", "device": {"os": "a", "build": 7}}', 1, "P1", ("a", 7)),
    ('{"store_id": 1, "promo_code": 5, "device": {"os": 4, "build": "7"}}', 1, "5", ("4", None)),
    ('{"store_id": 1, "promo_code": null, "device": {}}', 1, None, (None, None)),
    ('{"store_id": 1, "device": {"build": 3000000000, "other": [1], "os": "b"}}', 1, None, ("b", None)),
    ('{"store_id": 1, "device": {"build": 1.5}}', 1, None, (None, None)),
    ('{"store_id": 1, "device": null, "Promo_Code": "x"}', 1, None, None),
    ('{"store_id": 1, "device": "{\\"os\\": \\"a\\"}", "promo_code": "y"}', 1, "y", None),
    ('{"store_id": 1, "device": [{"os": "a"}], "promo_code": {"a": 1}}', 1, '{"a":1}', None),
    ('{"store_id": 1, "device": 3}', 1, None, None),
    ('{"store_id": "1", "device": {"OS": "a"}}', None, None, (None, None)),
    ('{"store_id": 1, "promo_code": "P1"', None, None, None),
    ("null", None, None, None),
]


def test_new_fields_are_read_by_the_rules_of_the_old(spark):
    lines = spark.createDataFrame([(k, line) for k, (line, *_) in enumerate(LINES)], "k int, line string")
    got = {r.k: (r.store_id, r.promo_code, tuple(r.device) if r.device is not None else None) for r in parse_landed_lines(lines, keep=("k",), extra=NEW_FIELDS).collect()}
    assert got == {k: tuple(want) for k, (_, *want) in enumerate(LINES)}


def test_a_restart_with_new_fields_leaves_old_files_alone(spark, scratch):
    layout, landing = Layout(f"{scratch}/lake"), f"{scratch}/landing"
    line = '{"event_id": "%s", "promo_code": "P", "device": {"os": "a"}}'
    land = lambda *ids: spark.createDataFrame([(line % i,) for i in ids], "value string").write.mode("append").text(landing)
    land("old", "old")
    before = run_bronze_ingest(spark, landing, layout, landed_as_table=False)
    assert before.columns == list(BRONZE_COLUMNS)
    files = {f: open(f, "rb").read() for f in glob.glob(f"{scratch}/lake/data/**/*.parquet", recursive=True)}
    land("new")
    after = run_bronze_ingest(spark, landing, layout, landed_as_table=False, extra=NEW_FIELDS)
    assert sorted((r.event_id, r.promo_code) for r in after.collect()) == [("new", "P"), ("old", None), ("old", None)]
    assert all(open(f, "rb").read() == content for f, content in files.items())
    both = read_widened(spark, [layout.output(Layout.BRONZE)] * 2, WIDE_BRONZE_SCHEMA)
    assert both.count() == 6 and both.schema.simpleString() == WIDE_BRONZE_SCHEMA.simpleString()
