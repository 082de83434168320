"""Saved and caller-supplied SQL reports over the stored layers.

Each layer that a report mentions is registered as a temporary view under its table name; a report
is Spark SQL text, optionally with named parameters (``:name``) bound by Spark, never by string
formatting."""

from __future__ import annotations

import re
from functools import reduce
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import BRONZE, LANDED, LIVE_BRONZE, LIVE_METRICS, LIVE_SILVER, METRICS, SILVER, TableSource, Tables

REPORT_LAYERS = (LANDED, BRONZE, SILVER, METRICS, LIVE_BRONZE, LIVE_SILVER, LIVE_METRICS)
SAVED_REPORTS = ("pipeline_health_recent", "delay_trend_all", "events_volume_recent")


def saved_report_sql(name: str) -> str:
    """Text of a saved report shipped with the library (``sql/<name>.sql``)."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


GOLD_COVERAGE_SQL = saved_report_sql("gold_coverage")


def run_report(spark: SparkSession, root: TableSource, sql: str, args: dict | None = None) -> DataFrame:
    """Run one report (SQL text) with the stored layers it mentions registered by name."""
    tables = Tables(spark, root)
    for name in REPORT_LAYERS:
        if re.search(rf"\b{name}\b", sql):
            tables.read(name).createOrReplaceTempView(name)
    return spark.sql(sql, args=args or None)


def run_sql_file(spark: SparkSession, root: TableSource, path: str | None = None) -> DataFrame:
    """The rows of the SELECT statement in a file; without one, of the Gold coverage report."""
    if path is None:
        return run_report(spark, root, GOLD_COVERAGE_SQL)
    if not Path(path).is_file():
        raise FileNotFoundError(f"no SQL file at {path}")
    return run_report(spark, root, Path(path).read_text().strip().rstrip(";"))


def saved_sql_reports(spark: SparkSession, root: TableSource) -> DataFrame:
    """The rows of every saved report, each as JSON beside the report's name."""
    parts = [
        run_report(spark, root, saved_report_sql(name)).select(F.lit(name).alias("report"), F.to_json(F.struct("*")).alias("row"))
        for name in SAVED_REPORTS
    ]
    return reduce(DataFrame.unionByName, parts)
