"""Event-time parsing, second arithmetic and one-minute windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time texts: ISO 8601 with 'T' and an offset or 'Z', or a space-separated
# date and time with no offset (read as UTC).  The fraction is optional in both.
ISO_OFFSET_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{2}:\d{2}\z"
ISO_Z_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z\z"
SPACE_NO_OFFSET_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?\z"



def event_ts_shape(text: Column) -> Column:
    """The shape of an event-time text: 'iso_offset', 'iso_z', 'space_no_offset' or null."""
    return (
        F.when(text.rlike(ISO_OFFSET_PATTERN), F.lit("iso_offset"))
        .when(text.rlike(ISO_Z_PATTERN), F.lit("iso_z"))
        .when(text.rlike(SPACE_NO_OFFSET_PATTERN), F.lit("space_no_offset"))
    )


def parse_event_time(text: Column) -> Column:
    """Parse an event-time text into a UTC timestamp; any other text, or an impossible
    date or time such as February 30, gives null instead of failing the job."""
    return F.when(event_ts_shape(text).isNotNull(), F.try_to_timestamp(text))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole epoch seconds of ``end`` minus whole epoch seconds of ``start``, each rounded
    down first, so 00:00:00.9 to 00:00:01.1 gives 1.  Not clamped; may be negative."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def elapsed_seconds_clamped(start: Column, end: Column) -> Column:
    """Whole seconds elapsed from ``start`` to ``end``, truncated toward zero and never
    below 0; null when ``start`` is null (``greatest`` alone would turn null into 0)."""
    whole = F.timestamp_diff("SECOND", start, end)
    return F.when(start.isNotNull() & end.isNotNull(), F.greatest(F.lit(0).cast("long"), whole))


def minute_window(ts: Column) -> Column:
    """Epoch-aligned, half-open one-minute tumbling window of ``ts`` (a struct with start and
    end).  ``F.window`` keeps the column usable as a streaming watermark key."""
    return F.window(ts, "1 minute")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp; sessions run with the UTC time zone."""
    return F.to_date(ts)
