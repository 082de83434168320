"""Serving queries over the Gold pipeline metrics: latest KPIs, trends, recent rows and the
saved reports.  Sort-plus-limit pairs stay adjacent so Spark plans a distributed top-k
(``TakeOrderedAndProject``) instead of a global sort."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.rounding import round_report
from ..functions.times import whole_seconds_between
from ..schemas import KPI_COLUMNS, METRICS_COLUMNS, SILVER_COLUMNS

# Look-back choices the dashboard offers, in days.
LOOKBACK_CHOICES = (1, 3, 7, 14)
DEFAULT_LOOKBACK_DAYS = 1
RECENT_ROWS = 100
SAVED_REPORT_ROWS = 60
PREVIEW_ROWS = 10


def newest_first() -> list[Column]:
    """Newest row first: greater window_start, ties to the greater computed_at."""
    return [F.col("window_start").desc(), F.col("computed_at").desc()]


def oldest_first() -> list[Column]:
    return [F.col("window_start").asc(), F.col("computed_at").asc()]


def _as_timestamp(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, (dt.datetime, dt.date)):
        return F.lit(value).cast("timestamp")
    return F.lit(str(value)).cast("timestamp")


def default_as_of(metrics: DataFrame, column: str = "window_end") -> Column:
    """The greatest ``column`` in the table, as a literal.

    It is one distributed aggregate returning a single value, resolved when the query is
    built, so the look-back predicate is a plain literal comparison: it is pushed into the
    Parquet scan (row-group skipping) and, with ``prune_partitions``, prunes date
    partitions, which a scalar subquery could not.  An empty table gives null, so the
    look-back keeps nothing."""
    # As microseconds: a datetime would pass through the driver's own time zone.
    value = metrics.agg(F.unix_micros(F.max(column))).first()[0]
    return F.timestamp_micros(F.lit(value).cast("long"))


def lookback_filter(
    metrics: DataFrame,
    days: float = DEFAULT_LOOKBACK_DAYS,
    as_of=None,
    prune_partitions: bool = False,
) -> DataFrame:
    """Rows with ``window_start`` at or after ``as_of`` minus ``days`` times 24 hours; no
    upper bound.  ``as_of`` defaults to the greatest ``window_end``.

    With ``prune_partitions`` the same bound is also put on ``window_date`` so only recent
    date partitions of a partitioned Gold table are listed and read; use it on tables whose
    ``window_date`` is derived from ``window_start``, as this library writes them."""
    cutoff = (_as_timestamp(as_of) if as_of is not None else default_as_of(metrics)) - F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.lit(float(days) * 86400)
    )
    cond = F.col("window_start") >= cutoff
    if prune_partitions:
        cond = cond & (F.col("window_date") >= F.to_date(cutoff))
    return metrics.where(cond)


def latest_kpi(metrics: DataFrame) -> DataFrame:
    """KPI columns of the newest row, ignoring the look-back; no row for an empty table."""
    return metrics.orderBy(*newest_first()).limit(1).select(*KPI_COLUMNS)


def metrics_trend(
    metrics: DataFrame, days: float = DEFAULT_LOOKBACK_DAYS, as_of=None, prune_partitions: bool = False
) -> DataFrame:
    """Rows in the look-back, oldest first, for the throughput and latency charts."""
    return (
        lookback_filter(metrics, days, as_of, prune_partitions)
        .orderBy(*oldest_first())
        .select(
            "window_start",
            "events_valid_count",
            "avg_processing_delay_sec",
            "p95_processing_delay_sec",
            "latest_event_ts_seen",
            "computed_at",
        )
    )


def recent_metrics(
    metrics: DataFrame, days: float = DEFAULT_LOOKBACK_DAYS, as_of=None, rows: int = RECENT_ROWS,
    prune_partitions: bool = False,
) -> DataFrame:
    """The newest ``rows`` rows in the look-back, KPI columns, newest first."""
    return lookback_filter(metrics, days, as_of, prune_partitions).orderBy(*newest_first()).limit(rows).select(*KPI_COLUMNS)


def recent_health(metrics: DataFrame, rows: int = SAVED_REPORT_ROWS) -> DataFrame:
    """The newest ``rows`` rows however old ('last 60 minutes' means rows), with the mean
    delay rounded to 2 places and the seconds from the latest event to emission."""
    return (
        metrics.orderBy(*newest_first())
        .limit(rows)
        .select(
            "window_start",
            "window_end",
            "events_valid_count",
            round_report(F.col("avg_processing_delay_sec")).alias("avg_processing_delay_sec"),
            "p95_processing_delay_sec",
            "latest_event_ts_seen",
            "computed_at",
            whole_seconds_between(F.col("latest_event_ts_seen"), F.col("computed_at")).alias("freshness_gap_sec"),
        )
    )


def delay_trend(metrics: DataFrame) -> DataFrame:
    """Mean (rounded) and p95 delay of every row, all history, oldest first."""
    return metrics.orderBy(*oldest_first()).select(
        "window_start",
        round_report(F.col("avg_processing_delay_sec")).alias("avg_processing_delay_sec"),
        "p95_processing_delay_sec",
    )


def events_volume(metrics: DataFrame, rows: int = SAVED_REPORT_ROWS) -> DataFrame:
    """Window start and valid count of the newest ``rows`` rows, however old."""
    return metrics.orderBy(*newest_first()).limit(rows).select("window_start", "events_valid_count")


def metrics_preview(metrics: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Every column of the newest ``rows`` rows."""
    return metrics.orderBy(*newest_first()).limit(rows).select(*METRICS_COLUMNS)


# Chart series in their display order.
TREND_SERIES = ("events_valid_count", "avg_processing_delay_sec", "p95_processing_delay_sec")


def trend_series(
    metrics: DataFrame, days: float = DEFAULT_LOOKBACK_DAYS, as_of=None, prune_partitions: bool = False
) -> DataFrame:
    """The chart series in long form: three rows per look-back row (window_start, series,
    value as a double, nulls kept), ordered by window_start then series."""
    entries = F.array(
        *[
            F.struct(F.lit(i).alias("_ord"), F.lit(name).alias("series"), F.col(name).cast("double").alias("value"))
            for i, name in enumerate(TREND_SERIES)
        ]
    )
    return (
        lookback_filter(metrics, days, as_of, prune_partitions)
        .select("window_start", F.inline(entries))
        .orderBy("window_start", "_ord")
        .select("window_start", "series", "value")
    )


def date_range_filter(silver: DataFrame, start_date, end_date) -> DataFrame:
    """Silver rows whose ``event_date`` lies in [start_date, end_date].  The predicate is on
    the partition column, so a partitioned Silver table reads only those partitions."""
    return silver.where(
        F.col("event_date").between(F.lit(str(start_date)).cast("date"), F.lit(str(end_date)).cast("date"))
    ).select(*SILVER_COLUMNS)


def year_range(year: int) -> tuple[dt.date, dt.date]:
    """The inclusive date range of a calendar year, for :func:`date_range_filter`."""
    return dt.date(year, 1, 1), dt.date(year, 12, 31)
