"""Places of rows in a global order, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_places(rows: DataFrame, *order) -> DataFrame:
    """Adds ``place`` (1, 2, 3, ...) to every row by the given order.

    Rows are sorted in ranges; a row's place is what the earlier ranges hold plus its place in its
    own.  Only one number per range is broadcast.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = (
        rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
        .withColumns({"_range": F.spark_partition_id(), "_at": F.monotonically_increasing_id()})
        .checkpoint()
    )
    sizes = sorted_rows.groupBy("_range").agg(F.count(F.lit(1)).alias("n"), F.min("_at").alias("first")).collect()
    before, starts = 0, []
    for r in sorted(sizes):
        starts.append((r["_range"], before + 1 - r["first"]))
        before += r["n"]
    starts = F.broadcast(rows.sparkSession.createDataFrame(starts, "_range int, _start long"))
    return sorted_rows.join(starts, "_range").withColumn("place", F.col("_start") + F.col("_at")).drop("_range", "_at", "_start")
