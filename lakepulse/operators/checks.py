"""Data checks over stored layers: metric invariants, gaps, rewritten windows, schema
layout, layer counts, conservation through validation and dedup, and replay equivalence."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import SILVER_SCHEMA, sql_type_names

def one_minute():
    return F.expr("INTERVAL 1 MINUTE")


def consecutive_pairs(times: DataFrame, column: str) -> DataFrame:
    """(prev, cur) for each pair of consecutive distinct values of a timestamp column.

    The ordering runs per UTC day in parallel; only the per-day first and last values (one
    row per day) are ordered across days to link each day to the previous day present."""
    distinct = times.select(F.col(column).alias("ts")).where(F.col("ts").isNotNull()).distinct()
    day = distinct.withColumn("_day", F.to_date("ts"))
    within = day.select(
        F.lag("ts").over(Window.partitionBy("_day").orderBy("ts")).alias("prev"), F.col("ts").alias("cur")
    ).where(F.col("prev").isNotNull())
    days = day.groupBy("_day").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    across = days.select(
        F.lag("last").over(Window.orderBy("_day")).alias("prev"), F.col("first").alias("cur")
    ).where(F.col("prev").isNotNull())
    return within.unionByName(across)


def metrics_gaps(metrics: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Stretches with no metrics rows at least ``min_minutes`` long.  Repeated windows
    neither create nor hide gaps."""
    pairs = consecutive_pairs(metrics, "window_start").where(F.col("cur") > F.col("prev") + one_minute())
    gaps = pairs.select(
        (F.col("prev") + one_minute()).alias("gap_start"),
        F.col("cur").alias("gap_end"),
    ).withColumn("missing_minutes", F.timestamp_diff("MINUTE", F.col("gap_start"), F.col("gap_end")))
    return gaps.where(F.col("missing_minutes") >= min_minutes)


# (check, kind) in report order.
INVARIANT_CHECKS = (
    ("window_length", "failure"),
    ("window_alignment", "failure"),
    ("count_non_negative", "failure"),
    ("delay_present", "failure"),
    ("latest_in_window", "failure"),
    ("window_date", "failure"),
    ("duplicate_window", "failure"),
    ("gap", "report"),
    ("p95_below_mean", "report"),
)


def metrics_invariants(metrics: DataFrame) -> DataFrame:
    """Violations per invariant of the Gold metrics table, always all nine checks.

    Row-level checks are one aggregate pass; duplicates need one grouping by window_start
    and gaps one ordering of distinct windows."""
    c = F.col
    ws, we, latest = c("window_start"), c("window_end"), c("latest_event_ts_seen")

    def bad(cond):
        return F.count_if(~F.coalesce(cond, F.lit(False)))

    row_checks = metrics.agg(
        bad(we == ws + one_minute()).alias("window_length"),
        bad(F.unix_micros(ws) % F.lit(60_000_000) == 0).alias("window_alignment"),
        bad(c("events_valid_count") >= 0).alias("count_non_negative"),
        bad(c("avg_processing_delay_sec").isNotNull() & c("p95_processing_delay_sec").isNotNull()).alias(
            "delay_present"
        ),
        bad((latest >= ws) & (latest < we)).alias("latest_in_window"),
        bad(c("window_date") == F.to_date(ws)).alias("window_date"),
        F.count_if(c("p95_processing_delay_sec") < c("avg_processing_delay_sec")).alias("p95_below_mean"),
    )
    dup = (
        metrics.groupBy("window_start")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(c("n") > 1, c("n"))), F.lit(0)).cast("long").alias("duplicate_window"))
    )
    gap = (
        consecutive_pairs(metrics, "window_start")
        .agg(F.count_if(c("cur") > c("prev") + one_minute()).alias("gap"))
    )
    wide = row_checks.unionByName(dup, allowMissingColumns=True).unionByName(gap, allowMissingColumns=True)
    totals = wide.agg(*[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name, _ in INVARIANT_CHECKS])
    stack = F.array(
        *[
            F.struct(F.lit(name).alias("check"), F.lit(kind).alias("kind"), F.col(name).alias("violations"))
            for name, kind in INVARIANT_CHECKS
        ]
    )
    return totals.select(F.inline(stack))


def metrics_duplicate_windows(metrics: DataFrame) -> DataFrame:
    """Windows written more than once: rows, distinct versions (null equal to null),
    first and last emission and the spread of their counts.

    Exact repeats are collapsed first, so a window rewritten many times shuffles one row
    per version, not per copy."""
    versions = metrics.groupBy(*metrics.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy("window_start")
        .agg(
            F.sum("_copies").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.min("computed_at").alias("first_computed"),
            F.max("computed_at").alias("last_computed"),
            (F.max("events_valid_count") - F.min("events_valid_count")).alias("count_spread"),
        )
        .where(F.col("rows") > 1)
    )


def silver_schema_check(spark: SparkSession, schema: T.StructType, expected: T.StructType = SILVER_SCHEMA) -> DataFrame:
    """Compare a stored layer's schema with the expected layout: one row per expected column
    and per extra column, with both type names and whether they agree."""
    actual = dict(sql_type_names(schema))
    rows = []
    for name, want in sql_type_names(expected):
        got = actual.get(name)
        rows.append((name, want, got, got is not None and got == want))
    expected_names = {f.name for f in expected.fields}
    for name, got in sql_type_names(schema):
        if name not in expected_names:
            rows.append((name, None, got, False))
    return spark.createDataFrame(
        rows, "column_name string, expected_type string, actual_type string, ok boolean"
    )


def layer_row_counts(layers: dict[str, DataFrame]) -> DataFrame:
    """Rows of each named layer, repeats and nulls included."""
    counts = [df.select(F.lit(name).alias("layer"), F.count(F.lit(1)).alias("rows")) for name, df in layers.items()]
    return reduce(DataFrame.unionByName, counts)


def conservation_check(enriched: DataFrame, valid_rule) -> DataFrame:
    """Per ingest date: Bronze rows = valid + quarantined, and Silver rows = valid minus
    duplicates.

    One pass counts all three per date.  Dedup keeps each id's earliest arrival, so the
    date of a kept row is the date of its id's earliest ``_ingest_ts``: a hash aggregate of
    one timestamp per id gives the Silver count without materialising the dedup."""
    flagged = enriched.select("event_id", "_ingest_ts", "ingest_date", valid_rule.alias("_valid"))
    counts = flagged.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if("_valid").alias("valid_rows"),
        F.count_if(~F.col("_valid")).alias("quarantined_rows"),
    )
    kept = (
        flagged.where("_valid")
        .groupBy("event_id")
        .agg(F.min("_ingest_ts").alias("first_ingest"))
        .groupBy(F.to_date("first_ingest").alias("ingest_date"))
        .agg(F.count(F.lit(1)).alias("silver_rows"))
    )
    joined = counts.join(kept, "ingest_date", "left").fillna(0, ["silver_rows"])
    return joined.select(
        "ingest_date",
        "bronze_rows",
        "valid_rows",
        "quarantined_rows",
        "silver_rows",
        (F.col("valid_rows") - F.col("silver_rows")).alias("duplicates"),
        (F.col("bronze_rows") == F.col("valid_rows") + F.col("quarantined_rows")).alias("balanced"),
    )


def multiset_diff(left: DataFrame, right: DataFrame, ignore: tuple[str, ...] = ()) -> DataFrame:
    """Compare two versions of a table as multisets, ignoring the given columns (run ids,
    emission times): one row per distinct row of either side with its copies on each side.

    A single aggregation over both sides: identical rows meet in one group (nulls equal,
    NaN equal), and copies are counted map-side before the shuffle."""
    cols = [c for c in left.columns if c not in ignore]
    tagged = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    return tagged.groupBy(*cols).agg(
        F.sum("_l").cast("long").alias("left_copies"), F.sum("_r").cast("long").alias("right_copies")
    )
