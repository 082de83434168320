"""Batch access to stored layers and partitioned layer writes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .dated import DatedLayer, is_dated

# Rows per output file of a partitioned write; bounds file size without a hot partition
# ever being written by a single task.
DEFAULT_ROWS_PER_FILE = 2_000_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table by name from a folder of tables (``<root>/<name>.parquet``)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Read every partition of a stored layer in batch.

    The table root is read, never a glob of leaf files: a glob bypasses a streaming sink's
    commit log and loses the partition column.  A layer whose dates are replaced while readers go
    on is read through its markers."""
    return DatedLayer(spark, path).read() if is_dated(spark, path) else spark.read.parquet(path)


def read_widened(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """One table from folders written under older and newer layouts, repeats included.

    Fields of ``schema`` that a file lacks, nested ones too, are null in its rows.  Each folder is read
    by itself, so the commit log of a streaming sink among them stays in force."""
    return reduce(DataFrame.unionAll, [spark.read.schema(schema).parquet(path) for path in paths])


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_column: str,
    mode: str = "append",
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
    clustered: bool = False,
) -> None:
    """Write ``df`` under ``path`` partitioned by ``partition_column``.

    Rows are clustered by the partition value with a ``rebalance`` hint: adaptive execution
    then splits a hot value (a day holding a third of the data) into partitions of the
    advisory size and merges small ones, so each task writes few files and no task writes
    a whole hot day.  Rows read from files of one partition value each come ``clustered`` and are not
    shuffled again.  ``maxRecordsPerFile`` bounds file size."""
    (
        (df if clustered else df.hint("rebalance", partition_column))
        .write.mode(mode)
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy(partition_column)
        .parquet(path)
    )


@dataclass(frozen=True)
class Layout:
    """Where a set of layers lives: every output is paired with its own checkpoint.

    Both come from one root, so an output is never reset without its checkpoint (a new
    checkpoint over an old output silently skips batches)."""

    root: str
    # Folder of landed JSON-lines files feeding Bronze, when the layout has one.
    landing: str | None = None

    def output(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/data/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{name}"

    # Conventional layer names.
    BRONZE = "bronze/events"
    SILVER = "silver/events"
    QUARANTINE = "silver/quarantine"
    GOLD_EVENTS = "gold/events_per_minute"
    GOLD_BUCKETS = "gold/delay_buckets_per_minute"
    GOLD_PERCENTILES = "gold/latency_percentiles_per_minute"
    GOLD_METRICS = "gold/pipeline_metrics_per_minute"


# Files each micro-batch takes from an upstream layer.
DEFAULT_MAX_FILES_PER_TRIGGER = 30


def stored_schema(spark: SparkSession, path: str):
    """The schema of a stored layer, taken from its data; a layer without data files
    cannot define a stream, so this raises instead of guessing."""
    try:
        schema = spark.read.parquet(path).schema
    except Exception as err:
        raise RuntimeError(f"no data files in {path}; start the upstream job first") from err
    if not schema.fields:
        raise RuntimeError(f"no data files in {path}; start the upstream job first")
    return schema


def layer_stream(
    spark: SparkSession,
    path: str,
    schema=None,
    max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER,
    partition_column: str | None = None,
) -> DataFrame:
    """Tail a stored layer as a stream of its new files.

    With no schema, the schema is taken once from the stored layer (so the stream refuses
    to start while the layer is empty); partition columns come from the folder names.  With a given
    schema, name the layer's ``partition_column``: Spark reads it last, whatever its place."""
    schema = schema or stored_schema(spark, path)
    names = schema.fieldNames()
    reader = spark.readStream.schema(StructType(sorted(schema.fields, key=lambda f: f.name == partition_column)))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select(*names)
