"""Running the layer streams over staged inputs and reading back what they wrote.

Each ``run_*`` job starts the layer's streaming queries on a :class:`Layout` (outputs and
checkpoints under one root), lets them consume everything present with ``availableNow``
(including the final batch that advances the watermark), and returns a batch read of the
sink.  Calling a job again on the same layout resumes from its checkpoints: files already
read are not read again, the watermark and state carry over.  Live deployments start the
same queries with processing-time triggers and wait with ``await_any``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..operators import dedup
from ..schemas import BRONZE_SCHEMA, LANDED_SCHEMA, QUARANTINE_SCHEMA, SILVER_SCHEMA
from ..session import use_utc
from ..sources.landed import landed_text_stream
from ..sources.layers import DEFAULT_MAX_FILES_PER_TRIGGER, Layout, layer_stream, stored_schema
from ..streaming import bronze, gold, silver
from ..streaming.progress import ProgressLog
from ..streaming.sinks import (
    BRONZE_TRIGGER,
    LAYER_TRIGGER,
    REPLAY_TRIGGER,
    await_all,
    start_sink,
    state_partitions,
)


def read_sink(spark: SparkSession, path: str, schema: StructType, partition_column: str | None = None) -> DataFrame:
    """Batch read of a streaming sink through its commit log; the schema is pinned so a
    sink that has committed no file yet reads as empty.  A partition column comes last."""
    fields = [f for f in schema.fields if f.name != partition_column]
    if partition_column:
        fields.append(schema[partition_column])
    return spark.read.schema(StructType(fields)).parquet(path).select(*schema.fieldNames())


def landed_table_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed-line tables (``source_file``, ``line_no``, ``arrived_at``, ``line``)
    dropped into ``landing_dir`` as Parquet files, an alternative to raw JSON-lines files."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def run_bronze_ingest(
    spark: SparkSession,
    landing_dir: str,
    layout: Layout,
    landed_as_table: bool = True,
    trigger: dict | None = None,
    extra: StructType | None = None,
) -> DataFrame:
    """Ingest everything landed so far into Bronze and return the Bronze table, ``extra`` fields
    included; they are null in rows of earlier runs that did not read them."""
    use_utc(spark)
    lines = landed_table_stream(spark, landing_dir) if landed_as_table else landed_text_stream(spark, landing_dir)
    q = bronze.start_bronze_ingest(lines, layout, trigger or REPLAY_TRIGGER, extra)
    await_all([q])
    return read_sink(spark, layout.output(Layout.BRONZE), StructType(BRONZE_SCHEMA.fields + (extra.fields if extra else [])))


def run_silver(
    spark: SparkSession,
    bronze_path: str,
    layout: Layout,
    trigger: dict | None = None,
    bounded: bool = True,
    max_files_per_trigger: int = DEFAULT_MAX_FILES_PER_TRIGGER,
    run_id: str | None = None,
    partitions: int | None = None,
) -> tuple[DataFrame, DataFrame, list[StreamingQuery]]:
    """Run Silver and quarantine over the Bronze layer at ``bronze_path``; returns
    (silver, quarantine, queries)."""
    use_utc(spark)
    schema = stored_schema(spark, bronze_path)
    streams = [layer_stream(spark, bronze_path, schema, max_files_per_trigger) for _ in range(2)]
    with state_partitions(spark, partitions):
        queries = silver.start_silver(streams[0], streams[1], layout, trigger or REPLAY_TRIGGER, run_id, bounded)
        await_all(queries)
    return (
        read_sink(spark, layout.output(Layout.SILVER), SILVER_SCHEMA, "event_date"),
        read_sink(spark, layout.output(Layout.QUARANTINE), QUARANTINE_SCHEMA, "ingest_date"),
        queries,
    )


def run_gold(
    spark: SparkSession,
    silver_path: str,
    layout: Layout,
    tables: tuple[str, ...] = gold.GOLD_TABLES,
    trigger: dict | None = None,
    max_files_per_trigger: int = DEFAULT_MAX_FILES_PER_TRIGGER,
    partitions: int | None = None,
) -> dict[str, DataFrame]:
    """Run the Gold queries over the Silver layer at ``silver_path`` (its schema taken from
    the stored layer; an empty Silver refuses to start); returns each table read back."""
    use_utc(spark)
    schema = stored_schema(spark, silver_path)
    streams = {name: layer_stream(spark, silver_path, schema, max_files_per_trigger) for name in tables}
    with state_partitions(spark, partitions):
        queries = gold.start_gold(streams, layout, trigger or REPLAY_TRIGGER, tables)
        await_all(queries)
    sample = gold.gold_frames(spark.createDataFrame([], schema))
    return {name: read_sink(spark, layout.output(name), sample[name].schema, "window_date") for name in tables}


def run_end_to_end(
    spark: SparkSession,
    landing_dir: str,
    layout: Layout,
    landed_as_table: bool = True,
    partitions: int | None = None,
) -> dict[str, DataFrame]:
    """Landed lines -> Bronze -> Silver and quarantine -> four Gold tables, each stage a
    stream over the stored output of the one before."""
    run_bronze_ingest(spark, landing_dir, layout, landed_as_table)
    run_silver(spark, layout.output(Layout.BRONZE), layout, partitions=partitions)
    return run_gold(spark, layout.output(Layout.SILVER), layout, partitions=partitions)


# What a replayed dedup reads, keeps and returns of every event.
DEDUP_COLUMNS = ("event_id", "event_ts", "_ingest_ts")
# Stored rows for which a replayed dedup takes one more state partition.  Each partition costs every
# micro-batch some file operations, however few rows it gets.
ROWS_PER_STATE_PARTITION = 1_000_000


def run_dedup_stream(
    spark: SparkSession,
    valid_path: str,
    layout: Layout,
    bounded: bool = True,
    max_files_per_trigger: int = 1,
    partitions: int | None = None,
    presplit_buckets: int = 0,
    count_state: bool = True,
) -> tuple[DataFrame, ProgressLog]:
    """Stream valid events staged in arrival rounds of ``max_files_per_trigger`` files through
    the watermarked dedup on ``event_id``; returns the kept (event_id, event_ts, _ingest_ts) and
    the progress of every micro-batch.

    Without ``partitions``, a new stream splits its state by the number of rows stored at its start.
    Without ``count_state``, the progress gives 0 remembered rows: counting them costs one more look into
    the state for every row."""
    use_utc(spark)
    schema = stored_schema(spark, valid_path)
    # Only what the dedup needs and keeps is read and passed on.
    stream = layer_stream(spark, valid_path, schema, max_files_per_trigger).select(*DEDUP_COLUMNS)
    kept = dedup.dedup_stream(stream, "event_id", dedup.SILVER_DEDUP_WATERMARK, bounded, presplit_buckets)
    if partitions is None:
        partitions = 1 + spark.read.schema(schema).parquet(valid_path).count() // ROWS_PER_STATE_PARTITION
    name = "dedup_bounded" if bounded else "dedup_unbounded"
    with state_partitions(spark, partitions, on_disk=True, count_rows=count_state), ProgressLog(spark) as log:
        log.follow([start_sink(kept, layout, name, trigger=REPLAY_TRIGGER, query_name=name)])
    return read_sink(spark, layout.output(name), kept.schema), log


def start_layers(
    spark: SparkSession,
    lines: DataFrame,
    layout: Layout,
    bronze_trigger: dict | None = None,
    layer_trigger: dict | None = None,
    max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER,
) -> list[StreamingQuery]:
    """Start every layer at once for a live deployment: one Bronze, two Silver and four
    Gold queries, each with its own checkpoint under ``layout``.  Downstream layers use the
    declared schemas, so they can start before their upstream has written anything.  Wait
    with ``await_any``: the job ends when any of its queries ends."""
    use_utc(spark)
    queries = [bronze.start_bronze_ingest(lines, layout, bronze_trigger or BRONZE_TRIGGER)]
    b = layout.output(Layout.BRONZE)
    bronze_streams = [layer_stream(spark, b, BRONZE_SCHEMA, max_files_per_trigger) for _ in range(2)]
    queries += silver.start_silver(bronze_streams[0], bronze_streams[1], layout, layer_trigger or LAYER_TRIGGER)
    s = layout.output(Layout.SILVER)
    silver_streams = {t: layer_stream(spark, s, SILVER_SCHEMA, max_files_per_trigger, "event_date") for t in gold.GOLD_TABLES}
    queries += gold.start_gold(silver_streams, layout, layer_trigger or LAYER_TRIGGER)
    return queries
