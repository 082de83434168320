"""Landed JSON lines: the file stream source and the parser shared by batch and streaming.

A landed line should be one JSON object with the seven declared fields.  Parsing never fails
a job: a line that is not one complete JSON object gives a row of seven nulls, and a field
holding a value of the wrong JSON type gives null for that field only.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ..functions.times import parse_event_time
from ..schemas import RAW_FIELDS, RAW_SCHEMA

# Every declared field read as its raw JSON text (or null when absent or JSON null).
_RAW_TEXT_SCHEMA = ", ".join(f"{name} string" for name in RAW_FIELDS)
_INT_FIELDS = ("store_id", "qty")
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The next number outside of strings, after whole strings and anything else.
_NUMBER = r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
_LINE_END = "~end of line~"


def is_blank(line: Column) -> Column:
    """Empty or only white space."""
    return line.rlike(r"^\s*$")


def is_json_object(line: Column) -> Column:
    """True when the whole line is one JSON object: not null, an array, a scalar, junk, two
    objects, an object with text after it, or one cut short by a half-written file.

    Spark's reader stops after the first value, so the line is read as the first of two items
    of an array: only a complete value leaves the second item in its place."""
    items = F.from_json(F.concat(F.lit("["), line, F.lit(f',"{_LINE_END}"]')), "array<string>", _JSON_OPTIONS)
    return F.coalesce(
        (F.size(items) == 2) & (F.get(items, 1) == _LINE_END) & line.rlike(r"^\s*\{"), F.lit(False)
    )


def _as_written(line: Column, names: list[str]) -> dict[str, Column]:
    """The text fields of a line in which one of them holds a number, an array or an object.

    Spark's reader renders numbers anew (``12.50`` becomes ``12.5``), so all numbers are read as marked
    strings and the marks removed again."""
    marked = F.regexp_replace(line, _NUMBER, '$1"~number:$2~"')
    parsed = F.from_json(marked, ", ".join(f"`{n}` string" for n in names), _JSON_OPTIONS)
    return {n: F.regexp_replace(parsed.getField(n), '"?~number:([^~"]*)~"?', "$1") for n in names}


def parse_fields(line: Column, extra: StructType | None = None) -> list[Column]:
    """The seven typed fields of a landed line, ``event_ts`` still as text.

    Spark's JSON reader applies the declared types: ``store_id`` and ``qty`` take only JSON
    integers within 32-bit range, a non-string value in a text field is kept as its JSON
    text with numbers as written, unknown fields are ignored, and a line that does not parse gives
    seven nulls.  ``price`` takes JSON numbers only: a quoted price is null, and a bare NaN or
    Infinity makes the line no JSON at all.  ``extra`` names further fields to read by the same
    rules; a nested field is null unless the line holds an object there."""
    schema = StructType(RAW_SCHEMA.fields + (extra.fields if extra else []))
    parsed = F.from_json(line, schema, _JSON_OPTIONS)
    texts = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
    other_value = line.rlike(rf'"({"|".join(map(re.escape, texts))})"\s*:\s*[-0-9\[{{]')
    written = _as_written(line, texts)
    whole = is_json_object(line)
    out = []
    for name in schema.fieldNames():
        value = parsed.getField(name)
        if name in written:
            value = F.when(other_value, written[name]).otherwise(value)
        out.append(F.when(whole, value).alias(name))
    return out


def parse_landed_lines(
    lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = (), extra: StructType | None = None
) -> DataFrame:
    """Parse landed lines into raw events: the kept columns, then the seven fields with
    ``event_ts`` typed, then the ``extra`` ones.  Blank lines give no row."""
    line = F.col(line_col)
    fields = parse_fields(line, extra)
    parsed = lines.where(~is_blank(line)).select(*[F.col(c) for c in keep], *fields)
    return parsed.withColumn("event_ts", parse_event_time(F.col("event_ts")))


def corrupt_text(line: Column) -> Column:
    """The line's text when it does not yield a clean record, else null.

    A line is corrupt when it is not one complete JSON object, when ``store_id``, ``qty`` or
    ``price`` is present with a value of the wrong JSON type, or when ``event_ts`` is
    present but does not parse.  Absent fields, JSON nulls and unknown fields are clean."""
    raw = F.from_json(line, _RAW_TEXT_SCHEMA, _JSON_OPTIONS)
    typed = F.from_json(line, RAW_SCHEMA, _JSON_OPTIONS)
    bad_int = [raw.getField(n).isNotNull() & typed.getField(n).isNull() for n in _INT_FIELDS]
    bad_price = raw.getField("price").isNotNull() & typed.getField("price").isNull()
    bad_ts = raw.getField("event_ts").isNotNull() & parse_event_time(raw.getField("event_ts")).isNull()
    any_bad = bad_int[0] | bad_int[1] | bad_price | bad_ts
    return F.when(~is_json_object(line) | any_bad, line)


def landed_text_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream JSON-lines files as they appear in ``landing_dir``: one row per line with its
    ``source_file`` (the file's URI), ready for :func:`parse_landed_lines`."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line")
    )


def read_landed_text(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Batch read of the JSON-lines files in ``landing_dir``, one row per line with its
    ``source_file``, for replays and audits of the landing folder."""
    return spark.read.format("text").load(landing_dir).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line")
    )


def read_landed_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landing folder as a table of lines: ``source_file``, ``line_no`` (1-based, in file
    order), ``arrived_at`` (the file's modification time) and ``line``.

    Lines are numbered without sorting them.  Each split of a file is read in order by one
    task, so its rows carry consecutive ``monotonically_increasing_id`` values; a line's
    number is the count of rows in the file's earlier splits plus its offset in its own
    split.  Only the per-split counts (one row per split) are ordered, so a huge file is
    numbered by many tasks."""
    raw = spark.read.format("text").load(landing_dir).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    splits = raw.groupBy("source_file", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy("source_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "source_file", "_split", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = raw.join(offsets, ["source_file", "_split"])
    return numbered.select(
        "source_file",
        (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("int").alias("line_no"),
        "arrived_at",
        "line",
    )
