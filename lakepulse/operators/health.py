"""Dashboard health indicators over the whole Gold metrics table.

The dashboard computed these for one row in its own process; here they are column
expressions, so they apply to every row and stay in the JVM."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ..functions import status as S
from ..functions.times import elapsed_seconds_clamped
from . import serving

log = logging.getLogger(__name__)


def _as_of_column(as_of) -> Column:
    """``as_of`` as a timestamp column; by default each row's own ``window_end``."""
    if as_of is None:
        return F.col("window_end")
    return serving._as_timestamp(as_of)


def freshness_gap(latest_event_ts: Column, as_of: Column) -> Column:
    """Whole seconds from the latest event to ``as_of``, truncated, at least 0, null when
    there is no latest event."""
    return elapsed_seconds_clamped(latest_event_ts, as_of)


def with_freshness_gap(metrics: DataFrame, as_of=None) -> DataFrame:
    return metrics.select(
        "window_start",
        "window_end",
        "latest_event_ts_seen",
        "computed_at",
        freshness_gap(F.col("latest_event_ts_seen"), _as_of_column(as_of)).alias("freshness_gap_sec"),
    )


def kpi_defaults(metrics: DataFrame) -> DataFrame:
    """The KPI values with missing ones defaulted: count 0, mean and p95 0.0."""
    return metrics.select(
        "window_start",
        "computed_at",
        F.coalesce(F.col("events_valid_count"), F.lit(0).cast("long")).alias("events_per_min"),
        F.coalesce(F.col("avg_processing_delay_sec"), F.lit(0.0)).alias("avg_delay_sec"),
        F.coalesce(F.col("p95_processing_delay_sec").cast("double"), F.lit(0.0)).alias("p95_delay_sec"),
    )


def freshness_status(metrics: DataFrame, as_of=None) -> DataFrame:
    gap = freshness_gap(F.col("latest_event_ts_seen"), _as_of_column(as_of))
    return metrics.select(
        "window_start",
        "computed_at",
        gap.alias("freshness_gap_sec"),
        S.freshness_status(gap).alias("freshness_status"),
    )


def latency_status(metrics: DataFrame) -> DataFrame:
    """Classify the p95 before any default, so a null p95 reads Unknown, not Healthy."""
    return metrics.select(
        "window_start",
        "computed_at",
        "p95_processing_delay_sec",
        S.latency_status(F.col("p95_processing_delay_sec")).alias("latency_status"),
    )


def health_alerts(metrics: DataFrame, as_of=None) -> DataFrame:
    """Rows whose freshness or latency status is Warning or Critical, with a level: 'error'
    if either is Critical, else 'warning'.  Unknown raises nothing."""
    fresh = S.freshness_status(freshness_gap(F.col("latest_event_ts_seen"), _as_of_column(as_of)))
    lat = S.latency_status(F.col("p95_processing_delay_sec"))
    labelled = metrics.select(
        "window_start", "computed_at", fresh.alias("freshness_status"), lat.alias("latency_status")
    )
    f, l = F.col("freshness_status"), F.col("latency_status")
    return labelled.where(S.is_alerting(f) | S.is_alerting(l)).withColumn(
        "level", F.when((f == S.CRITICAL) | (l == S.CRITICAL), F.lit("error")).otherwise(F.lit("warning"))
    )


@dataclass
class LoadedDashboard:
    """The rows of one refresh; ``kpi`` is None while the metrics table is empty."""

    kpi: Row | None
    trend: list[Row]
    recent: list[Row]


@dataclass
class DashboardRefresh:
    """Everything one dashboard refresh loads: the KPI card row, the trend rows of the
    look-back and the newest rows of the look-back."""

    kpi: DataFrame
    trend: DataFrame
    recent: DataFrame

    def load(self) -> LoadedDashboard:
        """Runs all three.  The trend is bounded by the minutes of the look-back."""
        loaded = LoadedDashboard(self.kpi.first(), self.trend.collect(), self.recent.collect())
        if loaded.kpi is None:
            log.warning("the metrics table is empty: no window to show yet")
        return loaded


def kpi_snapshot(metrics: DataFrame, as_of=None) -> DataFrame:
    """The newest row's KPIs with freshness and latency status; no row when the table is
    empty.  ``as_of`` defaults to the greatest ``computed_at`` in the table."""
    clock = serving._as_timestamp(as_of) if as_of is not None else serving.default_as_of(metrics, "computed_at")
    newest = metrics.orderBy(*serving.newest_first()).limit(1)
    # The gap is computed once (the clock may be a scalar subquery) and then classified.
    with_gap = newest.select(
        "window_start",
        "events_valid_count",
        "avg_processing_delay_sec",
        "p95_processing_delay_sec",
        freshness_gap(F.col("latest_event_ts_seen"), clock).alias("freshness_gap_sec"),
    )
    return with_gap.select(
        "window_start",
        F.coalesce(F.col("events_valid_count"), F.lit(0).cast("long")).alias("events_per_min"),
        F.coalesce(F.col("avg_processing_delay_sec"), F.lit(0.0)).alias("avg_delay_sec"),
        F.coalesce(F.col("p95_processing_delay_sec").cast("double"), F.lit(0.0)).alias("p95_delay_sec"),
        "freshness_gap_sec",
        S.freshness_status(F.col("freshness_gap_sec")).alias("freshness_status"),
        S.latency_status(F.col("p95_processing_delay_sec")).alias("latency_status"),
    )


def dashboard_refresh(
    metrics: DataFrame, days: float = serving.DEFAULT_LOOKBACK_DAYS, as_of=None, prune_partitions: bool = False
) -> DashboardRefresh:
    """One refresh: the KPI snapshot, the trend and the recent rows, all from one table.
    The look-back anchor (the greatest ``window_end``) is resolved once for both lists."""
    anchor = serving.default_as_of(metrics)
    return DashboardRefresh(
        kpi=kpi_snapshot(metrics, as_of),
        trend=serving.metrics_trend(metrics, days, anchor, prune_partitions),
        recent=serving.recent_metrics(metrics, days, anchor, prune_partitions=prune_partitions),
    )


def alert_incidents(metrics: DataFrame, as_of=None) -> DataFrame:
    """Runs of consecutive alerting minutes merged into incidents.

    A minute alerts when its freshness or latency status is Warning or Critical (as in
    :func:`health_alerts`; a window written twice alerts if either copy does).  Each
    maximal run of consecutive one-minute windows is one incident: its start, end, length in
    minutes, level ('error' if any minute is Critical) and peak p95 delay.

    Islands are found without a global sort: minutes are numbered within each UTC day in
    parallel, and each day's numbering is offset by the count of alerting minutes on earlier
    days (a running sum over one row per day).  Minute number minus that global rank is then
    constant along a run, also across midnight, and names the incident."""
    fresh = S.freshness_status(freshness_gap(F.col("latest_event_ts_seen"), _as_of_column(as_of)))
    lat = S.latency_status(F.col("p95_processing_delay_sec"))
    flagged = metrics.select("window_start", "p95_processing_delay_sec", fresh.alias("_f"), lat.alias("_l")).where(
        S.is_alerting(F.col("_f")) | S.is_alerting(F.col("_l"))
    )
    critical = (F.col("_f") == S.CRITICAL) | (F.col("_l") == S.CRITICAL)
    minutes = flagged.groupBy("window_start").agg(
        F.max(F.when(critical, 1).otherwise(0)).alias("_error"),
        F.max("p95_processing_delay_sec").alias("_p95"),
    )
    minutes = minutes.withColumn("_day", F.to_date("window_start"))
    per_day = minutes.groupBy("_day").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_day.select(
        "_day",
        (F.sum("_n").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, ["_before"])
    ranked = minutes.withColumn("_rank", F.row_number().over(Window.partitionBy("_day").orderBy("window_start")))
    keyed = ranked.join(offsets, "_day").withColumn(
        "_island", (F.unix_seconds("window_start") / 60).cast("long") - (F.col("_before") + F.col("_rank"))
    )
    return keyed.groupBy("_island").agg(
        F.min("window_start").alias("incident_start"),
        (F.max("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("incident_end"),
        F.count(F.lit(1)).alias("minutes"),
        F.when(F.max("_error") == 1, F.lit("error")).otherwise(F.lit("warning")).alias("level"),
        F.max("_p95").alias("max_p95_delay_sec"),
    ).drop("_island")
