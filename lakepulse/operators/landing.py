"""Reports over landed JSON lines: parse with corrupt text kept, unknown fields, event-time
forms and a per-file audit.  All are single-pass projections and aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import event_ts_shape, parse_event_time
from ..schemas import RAW_FIELDS
from ..sources.landed import corrupt_text, is_blank, is_json_object, parse_fields


def json_type(value: Column) -> Column:
    """JSON type name of a variant value: array, boolean, null, number, object or string."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind.startswith("OBJECT"), F.lit("object"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .when(kind == "VOID", F.lit("null"))
        .when(kind == "STRING", F.lit("string"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind.isNotNull(), F.lit("number"))
    )


def raw_parse_keep_corrupt(landed: DataFrame) -> DataFrame:
    """Parse every non-blank landed line as Bronze ingest does, keeping the original text
    of each line that does not yield a clean record in ``corrupt_text``."""
    line = F.col("line")
    parsed = landed.where(~is_blank(line)).select(
        "source_file", "line_no", *parse_fields(line), corrupt_text(line).alias("corrupt_text")
    )
    return parsed.withColumn("event_ts", parse_event_time(F.col("event_ts")))


def unknown_field_report(landed: DataFrame, declared: tuple[str, ...] = RAW_FIELDS) -> DataFrame:
    """Top-level keys outside the declared schema, taken exactly as written, with the lines
    and files carrying them, first and last arrival, and the JSON types of their values."""
    line = F.col("line")
    fields = (
        landed.where(is_json_object(line))
        .select(
            "source_file",
            "line_no",
            "arrived_at",
            F.explode(F.from_json(line, "map<string,variant>")).alias("field", "value"),
        )
        .where(~F.col("field").isin(*declared))
    )
    # (source_file, line_no) identifies a line, so a key repeated within one line counts once.
    return fields.groupBy("field").agg(
        F.count_distinct("source_file", "line_no").alias("lines"),
        F.count_distinct("source_file").alias("files"),
        F.min("arrived_at").alias("first_arrived"),
        F.max("arrived_at").alias("last_arrived"),
        F.array_sort(F.collect_set(json_type(F.col("value")))).alias("json_types"),
    )


def event_ts_form(line: Column) -> Column:
    """The form of a line's event time: not_json, null, not_text, iso_offset, iso_z,
    space_no_offset or unparseable."""
    kind = F.schema_of_variant(F.from_json(line, "event_ts variant").getField("event_ts"))
    text = F.from_json(line, "event_ts string").getField("event_ts")
    shape = event_ts_shape(text)
    return (
        F.when(is_blank(line) | ~is_json_object(line), F.lit("not_json"))
        .when(text.isNull(), F.lit("null"))
        # An object that repeats a key has text but no variant value.
        .when(kind.isNull() | (kind != "STRING"), F.lit("not_text"))
        .when(shape.isNotNull() & F.try_to_timestamp(text).isNotNull(), shape)
        .otherwise(F.lit("unparseable"))
    )


def event_ts_form_report(landed: DataFrame) -> DataFrame:
    """Landed lines per event-time form, with each form's share of all landed lines.

    The share's denominator is a window sum over the (at most seven) form rows."""
    counts = landed.groupBy(event_ts_form(F.col("line")).alias("form")).agg(F.count(F.lit(1)).alias("lines"))
    return counts.withColumn("share", F.col("lines") / F.sum("lines").over(Window.partitionBy()))


def landed_file_audit(landed: DataFrame) -> DataFrame:
    """Per landed file: arrival, lines, blank and malformed lines, records, and whether the
    last line was cut short by a half-written write."""
    line = F.col("line")
    blank = is_blank(line)
    malformed = ~blank & ~is_json_object(line)
    flagged = landed.select("source_file", "line_no", "arrived_at", blank.alias("_blank"), malformed.alias("_bad"))
    return flagged.groupBy("source_file").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_blank").alias("blank_lines"),
        F.count_if("_bad").alias("malformed_lines"),
        F.count_if(~F.col("_blank") & ~F.col("_bad")).alias("records"),
        F.max_by("_bad", "line_no").alias("truncated_tail"),
    )
