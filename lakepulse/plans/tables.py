"""Loading the stored layers of a table folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..session import fresh_dir, use_utc
from ..sources.landed import read_landed_lines
from ..sources.layers import Layout, read_layer, read_table, write_partitioned

LANDED = "landed_lines"
BRONZE = "bronze_events"
SILVER = "silver_events"
METRICS = "minute_metrics"
# The same three layers over one stretch of days, as running jobs wrote them from each other.
LIVE_BRONZE = "live_bronze_events"
LIVE_SILVER = "live_silver_events"
LIVE_METRICS = "live_minute_metrics"


# What a job reads: a folder of ``<name>.parquet`` tables, or a deployment's Layout.
TableSource = str | Layout

# Where each table lives in a deployment's Layout.
LAYOUT_OUTPUTS = {
    BRONZE: Layout.BRONZE, SILVER: Layout.SILVER, METRICS: Layout.GOLD_METRICS,
    LIVE_BRONZE: Layout.BRONZE, LIVE_SILVER: Layout.SILVER, LIVE_METRICS: Layout.GOLD_METRICS,
}


@dataclass
class Tables:
    """The stored layers of a folder of tables (``<root>/<name>.parquet``) or of a live
    deployment's :class:`Layout` (its sink outputs, and its landing folder for the landed
    lines).  Every access pins the session to UTC."""

    spark: SparkSession
    root: str | Layout

    def __post_init__(self):
        use_utc(self.spark)

    def read(self, name: str) -> DataFrame:
        if isinstance(self.root, Layout):
            if name == LANDED:
                return self.landed()
            return read_layer(self.spark, self.root.output(LAYOUT_OUTPUTS[name]))
        return read_table(self.spark, self.root, name)

    def landed(self) -> DataFrame:
        if isinstance(self.root, Layout):
            if not self.root.landing:
                raise ValueError("this layout names no landing folder")
            return read_landed_lines(self.spark, self.root.landing)
        return read_table(self.spark, self.root, LANDED)

    def bronze(self) -> DataFrame:
        return self.read(BRONZE)

    def silver(self) -> DataFrame:
        return self.read(SILVER)

    def metrics(self) -> DataFrame:
        return self.read(METRICS)


def write_and_read(spark: SparkSession, df: DataFrame, name: str, partition_column: str) -> DataFrame:
    """Write ``df`` partitioned into a fresh folder below the shared root and return a read
    of the written table (schema pinned, so an empty result still reads)."""
    path = fresh_dir(spark, name)
    write_partitioned(df, path, partition_column, mode="errorifexists")
    return read_written(spark, path, df.schema, partition_column)


def read_written(spark: SparkSession, path: str, schema: StructType, partition_column: str) -> DataFrame:
    """Reads a partitioned table under a given schema, so one without any row still reads."""
    ordered = [f for f in schema.fields if f.name != partition_column] + [schema[partition_column]]
    return spark.read.schema(StructType(ordered)).parquet(path).select(*schema.fieldNames())
