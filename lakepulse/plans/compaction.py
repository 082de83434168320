"""Merges the many small files that a stream leaves in a layer, date by date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..sources.dated import DatedLayer

TARGET_BYTES = 128 << 20


def packed_files(files: DataFrame, column: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Adds to every file (``column, _file, _bytes``) the number of the merged file it goes to, ``_pack``.

    A date's files are taken in the order of their names and cut where ``target_bytes`` are reached, so
    rows that arrived together stay together and a pack has at most one file more than fits."""
    before = Window.partitionBy(column).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("_pack", F.floor(F.coalesce(F.sum("_bytes").over(before), F.lit(0)) / target_bytes).cast("int"))


def _digest(columns: list[str]) -> list[Column]:
    """Number of rows and two sums of hashes over whole rows, whatever their order."""
    hashes = [F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)") for seed in (1, 2)]
    return [F.count(F.lit(1)).alias("rows"), *[F.sum(h).alias(f"sum_{k}") for k, h in enumerate(hashes)]]


def compact(layer: DatedLayer, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merges the files of every date that has more of them than it needs.

    Returns ``<date>, rows, files_before, files_after`` per date.  Merged files are written beside the
    old ones and read back; a date is switched to them only if it still holds exactly its rows.  Dates
    with one file, or with files of the target size already, are left alone."""
    spark, date = layer.spark, layer.column
    rows = layer.with_files()
    path = fresh_dir(spark, "file-sizes")
    sizes = rows.groupBy(date, "_file").agg(F.first("_bytes").alias("_bytes"), F.count(F.lit(1)).alias("rows"))
    packed_files(sizes, date, target_bytes).write.parquet(path)
    packs = spark.read.parquet(path)
    dates = packs.groupBy(date).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files_before"), F.countDistinct("_pack").alias("merged"))
    loose = dates.where("merged < files_before")
    merged = loose.agg(F.sum("merged")).first()[0]
    if merged:
        old = rows.join(packs.join(loose, date, "left_semi").select("_file", "_pack"), "_file")
        columns = [c for c in layer.schema.fieldNames()]
        version = layer.stage(old.repartition(int(merged), date, "_pack").select(*columns), clustered=True)
        count = lambda df: df.groupBy(date).agg(*_digest(columns))
        before = count(layer.read().join(loose, date, "left_semi"))
        lost = before.exceptAll(count(layer.staged(version))).count()
        if lost:
            raise RuntimeError(f"{lost} dates of {layer.path} changed while they were compacted; the old files stay current")
        for _ in layer.switch(version):
            pass
    after = layer.with_files().groupBy(date).agg(F.countDistinct("_file").alias("files_after"))
    return dates.join(after, date).select(date, "rows", "files_before", "files_after")
