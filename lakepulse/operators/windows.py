"""Gold per-minute aggregates over Silver rows.

All use epoch-aligned, half-open one-minute tumbling windows of ``event_ts``; minutes (and
buckets) without events give no row.  Each aggregate is a hash aggregate with a partial
step before the shuffle, so a hot minute costs one partial row per task.  In a stream the
same functions run under a watermark and emit each window once, when it closes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import minute_window, utc_date
from ..schemas import (
    DELAY_BUCKETS_COLUMNS,
    EVENTS_PER_MINUTE_COLUMNS,
    LATENCY_PERCENTILES_COLUMNS,
    METRICS_COLUMNS,
)

GOLD_WATERMARK = "2 minutes"
# Relative accuracy of the approximate percentiles (Spark's default): the returned value's
# rank is within ceil(n / accuracy) of the exact rank.
PERCENTILE_ACCURACY = 10000


def _flatten(df: DataFrame, *rest: str) -> DataFrame:
    """Turn the window struct into start, end and UTC date columns."""
    return df.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *[F.col(c) for c in rest],
        utc_date(F.col("window.start")).alias("window_date"),
    )


def _by_minute(silver: DataFrame, *extra: str):
    return silver.groupBy(minute_window(F.col("event_ts")).alias("window"), *extra)


def daily_sales(sales: DataFrame) -> DataFrame:
    """Sales, units and revenue per day, store and channel.  A sale with a NaN price counts in
    sales and units, not in the revenue."""
    priced = ~F.isnan("price")
    return sales.groupBy("event_date", "store_id", "channel").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("qty").alias("units"),
        F.coalesce(F.sum(F.when(priced, F.col("price") * F.col("qty"))), F.lit(0.0)).alias("revenue"),
        F.count_if(F.isnan("price")).alias("unpriced_sales"),
    )


def events_per_minute(silver: DataFrame) -> DataFrame:
    """Rows per window, repeats included (Gold does not deduplicate)."""
    agg = _by_minute(silver).agg(F.count(F.lit(1)).alias("events_count"))
    return _flatten(agg, "events_count").select(*EVENTS_PER_MINUTE_COLUMNS)


def delay_buckets_per_minute(silver: DataFrame) -> DataFrame:
    """Rows per window and stored delay bucket."""
    agg = _by_minute(silver, "delay_bucket").agg(F.count(F.lit(1)).alias("events_count"))
    return _flatten(agg, "delay_bucket", "events_count").select(*DELAY_BUCKETS_COLUMNS)


def _approx_percentiles(col: Column, qs: list[float], accuracy: int) -> Column:
    """One sketch for all requested percentiles of a column; values are observed ones."""
    return F.percentile_approx(col, qs, accuracy)


def latency_percentiles_per_minute(silver: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of the processing delay per window, from one shared
    sketch per window."""
    agg = _by_minute(silver).agg(
        _approx_percentiles(F.col("processing_delay_sec"), [0.5, 0.9, 0.99], accuracy).alias("p")
    )
    out = agg.select(
        "window",
        F.col("p")[0].cast("long").alias("p50_delay_sec"),
        F.col("p")[1].cast("long").alias("p90_delay_sec"),
        F.col("p")[2].cast("long").alias("p99_delay_sec"),
    )
    return _flatten(out, "p50_delay_sec", "p90_delay_sec", "p99_delay_sec").select(*LATENCY_PERCENTILES_COLUMNS)


def exact_delay_percentiles_per_minute(silver: DataFrame) -> DataFrame:
    """Exact discrete p50, p90, p95 and p99 of the delay per window, and the row count.

    ``percentile_disc`` gives the value at ascending 1-based rank ceil(q * n).  Spark keeps a
    value -> count map per group and merges the maps across tasks, so memory follows the
    distinct delays of a window (whole seconds), not its rows."""
    delay = "processing_delay_sec"
    agg = _by_minute(silver).agg(
        F.count(F.lit(1)).alias("n"),
        *[
            F.expr(f"percentile_disc({q}) within group (order by {delay})").cast("long").alias(name)
            for name, q in (("p50_delay_sec", 0.5), ("p90_delay_sec", 0.9), ("p95_delay_sec", 0.95), ("p99_delay_sec", 0.99))
        ],
    )
    return _flatten(agg, "n", "p50_delay_sec", "p90_delay_sec", "p95_delay_sec", "p99_delay_sec")


def pipeline_metrics_per_minute(
    silver: DataFrame,
    computed_at: Column | None = None,
    exact_p95: bool = False,
    accuracy: int = PERCENTILE_ACCURACY,
) -> DataFrame:
    """Per window: valid count, mean delay, p95 delay, latest event time and emission time.

    ``computed_at`` defaults to the time the row is computed; pass an expression over the
    window columns (such as ``window_end`` plus a lag) for a reproducible clock.  The p95 is
    approximate by default, exact (rank ceil(0.95 n)) with ``exact_p95``."""
    delay = F.col("processing_delay_sec")
    p95 = (
        F.expr("percentile_disc(0.95) within group (order by processing_delay_sec)")
        if exact_p95
        else F.percentile_approx(delay, 0.95, accuracy)
    )
    agg = _by_minute(silver).agg(
        F.count(F.lit(1)).alias("events_valid_count"),
        F.avg(delay).alias("avg_processing_delay_sec"),
        p95.cast("long").alias("p95_processing_delay_sec"),
        F.max("event_ts").alias("latest_event_ts_seen"),
    )
    flat = _flatten(
        agg, "events_valid_count", "avg_processing_delay_sec", "p95_processing_delay_sec", "latest_event_ts_seen"
    )
    clock = computed_at if computed_at is not None else F.current_timestamp()
    return flat.withColumn("computed_at", clock).select(*METRICS_COLUMNS)


def daily_event_counts(silver: DataFrame) -> DataFrame:
    """Silver rows per event date."""
    return silver.groupBy("event_date").agg(F.count(F.lit(1)).alias("events_count"))


def delay_bucket_daily_share(silver: DataFrame) -> DataFrame:
    """Silver rows per event date and delay bucket, with each bucket's share of the day.

    The day total is a window sum over the already aggregated (date, bucket) rows, at most a
    handful per date, so no second pass over Silver is needed."""
    counts = silver.groupBy("event_date", "delay_bucket").agg(F.count(F.lit(1)).alias("events_count"))
    day = Window.partitionBy("event_date")
    return counts.withColumn("share", F.col("events_count") / F.sum("events_count").over(day))
