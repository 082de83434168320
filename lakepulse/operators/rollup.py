"""Delay percentiles of long periods, merged from one stored sketch per minute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import minute_window, utc_date

GRAINS = ("hour", "day")
QUANTILES = (0.5, 0.9, 0.99)
# Keeps ranks within about a thousandth of a period's rows; a sketch of fewer values is exact.
SKETCH_SIZE = 4000


def delay_summaries(silver: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """``window_start, events_count, delays, window_date``: a mergeable sketch of each minute's delays."""
    by_minute = silver.groupBy(minute_window(F.col("event_ts")).alias("window")).agg(
        F.count(F.lit(1)).alias("events_count"), F.kll_sketch_agg_bigint("processing_delay_sec", sketch_size).alias("delays")
    )
    start = F.col("window.start")
    return by_minute.select(start.alias("window_start"), "events_count", "delays", utc_date(start).alias("window_date"))


def delay_percentiles(summaries: DataFrame) -> DataFrame:
    """Percentiles of every hour and day, from the minutes' summaries alone.

    Values are observed delays.  One row per ``grain`` and ``period_start`` that holds a minute."""
    periods = F.array(*[F.struct(F.lit(g).alias("grain"), F.date_trunc(g, "window_start").alias("period_start")) for g in GRAINS])
    merged = (
        summaries.select(F.explode(periods).alias("period"), "events_count", "delays")
        .groupBy("period").agg(F.sum("events_count").alias("events_count"), F.kll_merge_agg_bigint("delays").alias("delays"))
    )
    at = lambda q: F.kll_sketch_get_quantile_bigint("delays", F.lit(q))
    return merged.select("period.*", "events_count", *[at(q).alias(f"p{round(100 * q)}_delay_sec") for q in QUANTILES])
