"""What a live stream's watermarks would drop, computed in batch over arrival rounds.

A round is one UTC hour of ``_ingest_ts`` holding valid rows, as when a stream reads an
hour's arrivals per micro-batch.  M(k) is the latest event time over rounds up to k.  A
stream filters late rows in micro-batch k with the watermark computed two batches back, so
a row of round k is late for a watermark delay d when its event time is at or before
M(k-2) - d.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import minute_window

# Watermark delays of the Silver dedup and the Gold windows.
SILVER_DELAY = "INTERVAL 10 MINUTES"
GOLD_DELAY = "INTERVAL 2 MINUTES"


def arrival_rounds(valid: DataFrame) -> DataFrame:
    """One row per round: its hour, row count and the late-row cutoff base M(k-2).

    Rows are reduced to one per hour before the ordering, so the running maximum is taken
    over hours (bounded by the time span), never over events."""
    per_hour = valid.groupBy(F.date_trunc("hour", F.col("_ingest_ts")).alias("round_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("event_ts").alias("round_max")
    )
    order = Window.orderBy("round_start")
    running = per_hour.withColumn(
        "m", F.max("round_max").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return running.withColumn("m_prev2", F.lag("m", 2).over(order)).drop("round_max", "m")


def _with_round_cutoff(valid: DataFrame) -> DataFrame:
    """Attaches each row's cutoff.  There is one round per hour of arrival (under 9,000 a year,
    whatever the number of events), so the rounds are broadcast and no event is shuffled."""
    rounds = F.broadcast(arrival_rounds(valid).select("round_start", "m_prev2"))
    return valid.withColumn("round_start", F.date_trunc("hour", F.col("_ingest_ts"))).join(rounds, "round_start")


def late_arrivals(valid: DataFrame) -> DataFrame:
    """Per round: valid rows, and how many the 10-minute Silver and the 2-minute Gold
    watermark would drop.  Rounds 0 and 1 report 0."""
    rows = _with_round_cutoff(valid)
    return rows.groupBy("round_start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("event_ts") <= F.col("m_prev2") - F.expr(SILVER_DELAY)).alias("late_silver"),
        F.count_if(F.col("event_ts") <= F.col("m_prev2") - F.expr(GOLD_DELAY)).alias("late_gold"),
    )


def watermark_loss_per_minute(valid: DataFrame) -> DataFrame:
    """Per one-minute window of event time: valid rows, and those a live Gold stream would
    drop under its 2-minute watermark that a batch replay keeps."""
    rows = _with_round_cutoff(valid)
    agg = rows.groupBy(minute_window(F.col("event_ts")).alias("window")).agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.count_if(F.col("event_ts") <= F.col("m_prev2") - F.expr(GOLD_DELAY)).alias("late_rows"),
    )
    return agg.select(
        F.col("window.start").alias("window_start"),
        "valid_rows",
        "late_rows",
        F.to_date(F.col("window.start")).alias("window_date"),
    )


def store_delay_profile(valid: DataFrame) -> DataFrame:
    """Per store: valid rows, rows whose event time lies after their arrival (a clock
    running ahead) and the largest such lead, exact p50 and p95 processing delay, and the
    rows a live Gold stream would drop as late.

    One aggregation by store after the round cutoff is attached; the hot flagship store is
    reduced per task before the shuffle, and the exact percentiles keep a delay -> count map
    per store."""
    delay = F.col("processing_delay_sec")
    rows = _with_round_cutoff(valid.select("store_id", "event_ts", "_ingest_ts", "processing_delay_sec"))
    return rows.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.count_if(delay < 0).alias("ahead_rows"),
        F.coalesce(F.max(F.when(delay < 0, -delay)), F.lit(0).cast("long")).alias("max_lead_sec"),
        F.expr("percentile_disc(0.5) within group (order by processing_delay_sec)").cast("long").alias("p50_delay_sec"),
        F.expr("percentile_disc(0.95) within group (order by processing_delay_sec)").cast("long").alias("p95_delay_sec"),
        F.count_if(F.col("event_ts") <= F.col("m_prev2") - F.expr(GOLD_DELAY)).alias("late_gold_rows"),
    )
