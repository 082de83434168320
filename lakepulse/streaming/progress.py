"""Micro-batch progress of streaming queries, received while they run."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

PROGRESS_SCHEMA = (
    "query string, batch_id bigint, batch_time string, rows_read bigint, rows_written bigint, "
    "state_rows bigint, state_rows_updated bigint, rows_dropped_late bigint, watermark string, "
    "trigger_ms bigint, add_batch_ms bigint"
)


# Names under which a stream observes the rows it takes in and those it hands to its sink.
READ = "read"
WRITTEN = "written"


def observed(df: DataFrame, name: str = WRITTEN) -> DataFrame:
    """Counts the rows of each micro-batch at this point; file sinks do not report them."""
    return df.observe(name, F.count(F.lit(1)).alias("rows"))


class ProgressLog(StreamingQueryListener):
    """Receives every micro-batch of the queries started within its ``with`` block.

    Spark itself keeps only a query's latest updates.  A listener is sent all of them, however long a
    query runs; a batch that is missing all the same is an error, never a smaller total.  ``report``
    is called with each batch as it ends."""

    def __init__(self, spark: SparkSession, report: Callable[[dict], None] | None = None):
        self.spark, self.report = spark, report
        self.batches: dict[tuple[str, int], tuple] = {}
        self.ended: set[str] = set()
        self.news = threading.Condition()

    def __enter__(self) -> ProgressLog:
        self.spark.streams.addListener(self)
        return self

    def __exit__(self, *failure) -> None:
        self.spark.streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        key, row = (str(p["runId"]), int(p["batchId"])), _row(p)
        with self.news:
            # A batch without data repeats the number of the next one; the fuller one stays.
            if key not in self.batches or (row[3], row[7]) >= (self.batches[key][3], self.batches[key][7]):
                self.batches[key] = row
        if self.report:
            self.report(dict(zip(FIELDS, row)))

    def onQueryTerminated(self, event) -> None:
        with self.news:
            self.ended.add(str(event.runId))
            self.news.notify_all()

    def follow(self, queries: list[StreamingQuery], patience: float = 60) -> None:
        """Waits until every query has ended, re-raising a failure, and its last news has arrived."""
        for query in queries:
            query.awaitTermination()
        runs = {str(query.runId) for query in queries}
        with self.news:
            if not self.news.wait_for(lambda: runs <= self.ended, patience):
                raise RuntimeError("Spark did not report the end of every query")

    def frame(self) -> DataFrame:
        """Rows read and written, state rows, rows dropped as late, watermark and durations of
        every micro-batch (one small record each)."""
        with self.news:
            rows = dict(self.batches)
        for run in {run for run, _ in rows}:
            numbers = {batch for r, batch in rows if r == run}
            if missing := set(range(min(numbers), max(numbers))) - numbers:
                raise RuntimeError(f"no progress was received of batches {sorted(missing)} of run {run}")
        return self.spark.createDataFrame(list(rows.values()), PROGRESS_SCHEMA)


FIELDS = [field.split()[0] for field in PROGRESS_SCHEMA.split(", ")]


def _row(p) -> tuple:
    states, durations = p.get("stateOperators") or [], p.get("durationMs") or {}
    seen = p.get("observedMetrics") or {}
    rows = lambda name: int(seen[name]["rows"]) if seen.get(name) is not None else None
    read = rows(READ)
    total = lambda name: sum(int(o.get(name) or 0) for o in states)
    return (
        p.get("name") or str(p.get("id")), int(p["batchId"]), p.get("timestamp"),
        int(p.get("numInputRows") or 0) if read is None else read, rows(WRITTEN),
        total("numRowsTotal"), total("numRowsUpdated"), total("numRowsDroppedByWatermark"),
        (p.get("eventTime") or {}).get("watermark"), durations.get("triggerExecution"), durations.get("addBatch"),
    )


def query_totals(progress: DataFrame) -> DataFrame:
    """What each query has read, written and dropped as late over all its micro-batches."""
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    return progress.groupBy("query").agg(total("rows_read"), total("rows_written"), total("rows_dropped_late").alias("late_rows"))
