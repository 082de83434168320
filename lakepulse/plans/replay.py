"""Replay equivalence: does a rebuild from Bronze match the live layers?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import minute_window
from ..operators import checks, dedup, enrich, quality
from ..schemas import METRICS_COLUMNS, SILVER_COLUMNS
from .tables import LIVE_BRONZE, LIVE_METRICS, LIVE_SILVER, TableSource, Tables

# Columns that legitimately differ between runs: run ids and emission times.
SILVER_IGNORED = ("_run_id",)
GOLD_IGNORED = ("computed_at",)


def layer_equivalence(layer: str, live: DataFrame, replay: DataFrame, day: str, ignore: tuple[str, ...]) -> DataFrame:
    """Per day: live and replayed rows, live rows the replay lost, replayed rows that are extra,
    and whether the two are the same multiset."""
    diff = checks.multiset_diff(live, replay, ignore)
    more = lambda a, b: F.sum(F.greatest(F.col(a) - F.col(b), F.lit(0))).cast("long")
    return (
        diff.groupBy(F.col(day).alias("day")).agg(
            F.sum("left_copies").cast("long").alias("live_rows"),
            F.sum("right_copies").cast("long").alias("replayed_rows"),
            more("left_copies", "right_copies").alias("lost_rows"),
            more("right_copies", "left_copies").alias("extra_rows"),
        )
        .select(F.lit(layer).alias("layer"), "*", (F.col("lost_rows") + F.col("extra_rows") == 0).alias("equivalent"))
    )


def replayed_metrics(silver: DataFrame) -> DataFrame:
    """The Gold pipeline metrics with an exact p95, which does not depend on how rows were split."""
    agg = silver.groupBy(minute_window(F.col("event_ts")).alias("window")).agg(
        F.count(F.lit(1)).alias("events_valid_count"),
        F.avg("processing_delay_sec").alias("avg_processing_delay_sec"),
        F.expr("percentile_disc(0.95) within group (order by processing_delay_sec)").cast("long").alias("p95_processing_delay_sec"),
        F.max("event_ts").alias("latest_event_ts_seen"),
    )
    start = F.col("window.start")
    return agg.select(
        start.alias("window_start"), F.col("window.end").alias("window_end"), "events_valid_count", "avg_processing_delay_sec",
        "p95_processing_delay_sec", "latest_event_ts_seen", F.lit(None).cast("timestamp").alias("computed_at"), F.to_date(start).alias("window_date"),
    ).select(*METRICS_COLUMNS)


def replay_equivalence(spark: SparkSession, root: TableSource) -> DataFrame:
    """Rebuild Silver and Gold from the live Bronze and compare both with the live layers, day
    by day.  The live layers are only read."""
    t = Tables(spark, root)
    silver = dedup.dedup_events(quality.valid_events(enrich.enrich_events(t.read(LIVE_BRONZE))))
    parts = [
        layer_equivalence("silver", t.read(LIVE_SILVER).select(*SILVER_COLUMNS), silver.select(*SILVER_COLUMNS), "event_date", SILVER_IGNORED),
        layer_equivalence("gold", t.read(LIVE_METRICS).select(*METRICS_COLUMNS), replayed_metrics(silver), "window_date", GOLD_IGNORED),
    ]
    return parts[0].unionByName(parts[1])
