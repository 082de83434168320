"""Gold metrics that stay complete: minutes are corrected by rows that arrive after they were closed.

An append-mode aggregate drops such rows.  Here every micro-batch adds its counts per minute and delay
to a stored summary, and the dates it touches are computed anew from the summary, so Silver is never
read twice and a correction costs what one date's summary weighs.  Every write carries the number of
its micro-batch and counts once, also when a failed batch is repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.times import minute_window, utc_date
from ..schemas import METRICS_COLUMNS, METRICS_SCHEMA
from ..sources.dated import ADD, REPLACE, DatedLayer
from ..sources.files import mark, names_in

# Tasks that hold the counts of a micro-batch, which are few whatever the number of shuffle partitions.
COUNT_TASKS = 8
CLOSING_DELAY = dt.timedelta(minutes=2)
EPOCH = dt.datetime(1970, 1, 1)
CORRECTED_SCHEMA = T.StructType([*METRICS_SCHEMA.fields, T.StructField("late_rows", T.LongType())])
SUMMARY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("processing_delay_sec", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("late", T.LongType()),
    T.StructField("latest_event_ts", T.TimestampType()),
    T.StructField("window_date", T.DateType()),
])


def metrics_from_summary(summary: DataFrame) -> DataFrame:
    """Pipeline metrics per minute, with an exact p95, and how many of a minute's rows were late."""
    delays = summary.groupBy("window_start", "processing_delay_sec").agg(
        F.sum("n").alias("n"), F.sum("late").alias("late"), F.max("latest_event_ts").alias("latest")
    )
    minute = Window.partitionBy("window_start")
    ranked = delays.withColumns({
        "upto": F.sum("n").over(minute.orderBy("processing_delay_sec")),
        "rank": F.expr("(95 * sum(n) OVER (PARTITION BY window_start) + 99) DIV 100"),
    })
    return ranked.groupBy("window_start").agg(
        F.sum("n").alias("events_valid_count"),
        (F.sum(F.col("n") * F.col("processing_delay_sec")) / F.sum("n")).alias("avg_processing_delay_sec"),
        F.min(F.when(F.col("upto") >= F.col("rank"), F.col("processing_delay_sec"))).alias("p95_processing_delay_sec"),
        F.max("latest").alias("latest_event_ts_seen"),
        F.sum("late").alias("late_rows"),
    ).withColumns({
        "window_end": F.col("window_start") + F.expr("INTERVAL 1 MINUTE"),
        "computed_at": F.current_timestamp(),
        "window_date": utc_date(F.col("window_start")),
    }).select(*METRICS_COLUMNS, "late_rows")


class CorrectedGold:
    """The corrected metrics below ``root``, the rows that came late, and the summary behind both."""

    def __init__(self, spark, root: str, late_schema: T.StructType | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self.metrics = DatedLayer(spark, f"{self.root}/metrics", "window_date", CORRECTED_SCHEMA)
        self.summary = DatedLayer(spark, f"{self.root}/summary", "window_date", SUMMARY_SCHEMA)
        self.late = DatedLayer(spark, f"{self.root}/late", "event_date", late_schema)

    def _latest(self) -> dict[int, dt.datetime]:
        """The latest event time up to each micro-batch so far."""
        marks = (name.split("~") for name in names_in(self.spark, f"{self.root}/batches"))
        return {int(batch): EPOCH + dt.timedelta(microseconds=int(latest)) for batch, latest in marks}

    def write_batch(self, rows: DataFrame, batch: int) -> None:
        """Takes in one micro-batch of Silver.

        A row is late when its minute had been closed before the batch began, as a stateful aggregate
        under the same watermark would judge it: by the latest event up to the batch before the last.

        Only the counts per minute and delay are held, not the rows, which are read once more if some of
        them are late.  So they should come from stored files, which give the same rows again."""
        latest, load = self._latest(), f"batch{batch}"
        window, utc = minute_window(F.col("event_ts")), lambda t: F.lit(t.replace(tzinfo=dt.timezone.utc))
        closed = F.lit(False) if batch - 2 not in latest else window["end"] <= utc(latest[batch - 2] - CLOSING_DELAY)
        start = F.col("window.start")
        rows = rows.withColumns({"_late": closed, "window_date": utc_date(window["start"])})
        counted = rows.groupBy(window.alias("window"), "processing_delay_sec", "window_date").agg(
            F.count(F.lit(1)).alias("n"), F.count_if("_late").alias("late"), F.max("event_ts").alias("latest_event_ts")
        ).withColumn("window_start", start).select(*SUMMARY_SCHEMA.fieldNames()).coalesce(COUNT_TASKS).persist()
        try:
            newest, late, days = counted.agg(F.unix_micros(F.max("latest_event_ts")), F.sum("late"), F.collect_set("window_date")).first()
            before = latest.get(batch - 1)
            newest = max(before or EPOCH, EPOCH + dt.timedelta(microseconds=newest or 0))
            if late:
                self.late.load_once(rows.where("_late").drop("_late", "window_date"), load, ADD, clustered=True)
            dates = {f"window_date={day}" for day in days}
            known = self.summary.read(dates).unionByName(counted)
            merged = known.groupBy("window_start", "processing_delay_sec", "window_date").agg(
                F.sum("n").alias("n"), F.sum("late").alias("late"), F.max("latest_event_ts").alias("latest_event_ts")
            )
            self.summary.load_once(merged.select(*SUMMARY_SCHEMA.fieldNames()), load, REPLACE)
        finally:
            counted.unpersist()
        # Minutes that this batch closes may lie on dates it has no rows of.
        if before is not None:
            first, last = ((t - CLOSING_DELAY).date() for t in (before, newest))
            dates |= {f"window_date={first + dt.timedelta(days=d)}" for d in range((last - first).days + 1)}
        table = metrics_from_summary(self.summary.read(dates)).where(F.col("window_end") <= utc(newest - CLOSING_DELAY))
        self.metrics.replace(table)
        if batch not in latest:
            mark(self.spark, f"{self.root}/batches/{batch}~{(newest - EPOCH) // dt.timedelta(microseconds=1)}")


def start_corrected_gold(silver: DataFrame, root: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Keeps the corrected metrics below ``root`` up to date with a stream of Silver rows."""

    def write(rows: DataFrame, batch: int) -> None:
        CorrectedGold(rows.sparkSession, root, silver.schema).write_batch(rows, batch)

    return silver.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).queryName("corrected_gold").trigger(**trigger).start()
