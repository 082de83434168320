"""Spikes and drops in the number of events per minute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASELINE_MINUTES = 60
FACTOR = 3


def throughput_anomalies(metrics: DataFrame, baseline_minutes: int = BASELINE_MINUTES, factor: int = FACTOR) -> DataFrame:
    """Minutes with over ``factor`` times, or under one ``factor``-th, of the mean events of the
    ``baseline_minutes`` before them.

    A minute without a row had no events.  Of several rows the latest computed counts, ties to the
    greater count.  Minutes with less than a full baseline behind them, or whose baseline holds
    fewer events than minutes, are not judged.

    Every minute adds its events to the baselines of the minutes after it, so silent minutes turn up
    without a calendar, and no task has to order the whole history."""
    minute = F.unix_seconds(F.date_trunc("minute", F.col("window_start")))
    per_minute = metrics.groupBy(minute.alias("at")).agg(
        F.max(F.struct("computed_at", F.coalesce("events_valid_count", F.lit(0)).alias("n")))["n"].alias("n")
    )
    first, last = metrics.agg(F.min(minute), F.max(minute)).first()
    after = F.explode(F.sequence(F.lit(0), F.lit(baseline_minutes)))
    judged = (
        per_minute.select("at", "n", after.alias("after"))
        .groupBy((F.col("at") + F.col("after") * 60).alias("at"))
        .agg(
            F.sum(F.when(F.col("after") == 0, F.col("n")).otherwise(0)).alias("events"),
            F.sum(F.when(F.col("after") > 0, F.col("n")).otherwise(0)).alias("before"),
        )
        .where(F.col("at").between(F.lit(first) + baseline_minutes * 60, F.lit(last)) & (F.col("before") >= baseline_minutes))
    )
    kind = F.when(F.col("events") * baseline_minutes > F.col("before") * factor, "spike").when(
        F.col("events") * baseline_minutes * factor < F.col("before"), "drop"
    )
    return judged.select(
        F.timestamp_seconds("at").alias("window_start"), "events", (F.col("before") / baseline_minutes).alias("expected_events"), kind.alias("kind")
    ).where("kind IS NOT NULL")
