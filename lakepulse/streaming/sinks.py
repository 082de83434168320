"""Starting append-only Parquet sinks, each paired with its own checkpoint."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ..sources.files import exists
from ..sources.layers import Layout
from .progress import observed

BRONZE_TRIGGER = {"processingTime": "10 seconds"}
LAYER_TRIGGER = {"processingTime": "60 seconds"}
REPLAY_TRIGGER = {"availableNow": True}


def check_pair(spark: SparkSession, layout: Layout, name: str) -> None:
    """Refuse half a pair: an output written by a stream without its checkpoint (a new
    checkpoint would silently skip or repeat batches) or a checkpoint without its output."""
    has_log = exists(spark, f"{layout.output(name)}/_spark_metadata")
    has_checkpoint = exists(spark, f"{layout.checkpoint(name)}/offsets")
    if has_log != has_checkpoint:
        raise RuntimeError(
            f"{name}: output and checkpoint must be kept or reset together "
            f"(output log present: {has_log}, checkpoint present: {has_checkpoint})"
        )


def start_sink(
    df: DataFrame,
    layout: Layout,
    name: str,
    partition_column: str | None = None,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append ``df`` to ``layout.output(name)`` with checkpoint ``layout.checkpoint(name)``,
    after checking that the two exist together or not at all.  The rows of every micro-batch are
    counted for its progress report."""
    check_pair(df.sparkSession, layout, name)
    writer = (
        observed(df).writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", layout.checkpoint(name))
        .trigger(**(trigger or LAYER_TRIGGER))
    )
    if partition_column:
        writer = writer.partitionBy(partition_column)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start(layout.output(name))


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query to end (as ``availableNow`` queries do), re-raising a failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")


def await_any(queries: list[StreamingQuery]) -> None:
    """Live mode: the job ends when any of its queries ends; the others are stopped."""
    if not queries:
        return
    spark = SparkSession.active()
    try:
        spark.streams.awaitAnyTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def catch_up(queries: list[StreamingQuery]) -> None:
    """Waits until running queries, given in the order of their layers, have taken in what has landed
    and closed the windows that it completes."""
    for q in queries:
        q.processAllAvailable()


STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
COUNT_STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None, on_disk: bool = False, count_rows: bool = True):
    """Run with ``partitions`` shuffle (and so state-store) partitions.

    A stateful query fixes its partition count in its checkpoint at its first start, so
    size it for the data it will keep: small for a replay of a few rounds, large for a
    live layer.  Keep the block open until the query has started its first batch (here:
    until an ``availableNow`` query ends); ``None`` leaves the session setting alone.

    ``on_disk`` keeps state in RocksDB, which stores only what a micro-batch changes.  Spark's default
    holds all state in memory and copies it for every micro-batch.  A query that goes on from a
    checkpoint stays with the store it began with.  Without ``count_rows``, RocksDB does not look up every
    key that is written or removed to keep the number of rows."""
    settings = STATE_SETTINGS | {COUNT_STATE_ROWS: str(count_rows).lower()} if on_disk else {}
    if partitions is not None:
        settings = settings | {"spark.sql.shuffle.partitions": str(partitions)}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
