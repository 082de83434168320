"""Names and marks in a folder of any file system that Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    place, files = _open(spark, path)
    return files.exists(place)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly below ``path``; none if it does not exist."""
    place, files = _open(spark, path)
    if not files.exists(place):
        return []
    # One call for all names: a folder may hold a mark for every micro-batch of a year.
    jvm = spark.sparkContext._jvm
    paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(files.listStatus(place))
    return sorted(p.rsplit("/", 1)[-1] for p in jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1].split(",") if p)


def mark(spark: SparkSession, path: str) -> None:
    """Creates an empty file, which other readers see at once or not at all."""
    place, files = _open(spark, path)
    files.mkdirs(place.getParent())
    files.create(place, False).close()
