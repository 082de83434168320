"""Command line: run a batch job over a folder of stored tables, or the live layer streams.

    python -m lakepulse [--ui] list
    python -m lakepulse [--ui] run JOB TABLES_FOLDER [--show N | --out PATH]
    python -m lakepulse [--ui] run JOB LAYOUT_ROOT --layout [--landing DIR] [...]
    python -m lakepulse [--ui] sql FILE TABLES_FOLDER [--layout] [--show N]
    python -m lakepulse [--ui] live LANDING_DIR LAYOUT_ROOT [--every SECONDS] [--files N]

Session settings (master, shuffle partitions, spark.checkpoint.dir, ...) come from
``spark-submit`` or the environment, as for any Spark application.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakepulse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run one batch job")
    run.add_argument("job")
    run.add_argument("tables", help="folder of <table>.parquet files, or a layout root with --layout")
    run.add_argument("--layout", action="store_true", help="read the layers of a live deployment's layout")
    run.add_argument("--landing", help="landing folder of that layout, for the landed-line reports")
    target = run.add_mutually_exclusive_group()
    target.add_argument("--show", type=int, default=20, help="print this many rows")
    target.add_argument("--out", help="write the result as Parquet to this path")
    sql = sub.add_parser("sql", help="show the rows of a SQL file over the stored tables")
    sql.add_argument("file")
    sql.add_argument("tables", help="as for run")
    sql.add_argument("--layout", action="store_true", help="as for run")
    sql.add_argument("--show", type=int, default=100, help="print this many rows")
    live = sub.add_parser("live", help="run every layer stream until one ends")
    live.add_argument("landing")
    live.add_argument("root")
    live.add_argument("--every", type=int, help="seconds between micro-batches of every layer")
    live.add_argument("--files", type=int, default=30, help="files that a micro-batch takes from the layer before")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)

    from .plans.catalog import BATCH_JOBS

    if args.command == "list":
        print("\n".join(sorted(BATCH_JOBS)))
        return 0

    from pyspark.sql import SparkSession

    spark = (
        SparkSession.builder.appName(f"lakepulse-{args.command}")
        .config("spark.ui.enabled", "true" if args.ui else "false")
        .getOrCreate()
    )
    if args.command == "run":
        if args.job not in BATCH_JOBS:
            parser.error(f"unknown job {args.job!r}; see 'lakepulse list'")
        source = args.tables
        if args.layout:
            from .sources.layers import Layout

            source = Layout(args.tables, landing=args.landing)
        df = BATCH_JOBS[args.job](spark, source)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return 0

    if args.command == "sql":
        from .plans.reports import run_sql_file
        from .sources.layers import Layout

        try:
            run_sql_file(spark, Layout(args.tables) if args.layout else args.tables, args.file).show(args.show, truncate=False)
        except FileNotFoundError as missing:
            print(missing, file=sys.stderr)
            return 1
        return 0

    from .plans.streams import start_layers
    from .sources.landed import landed_text_stream
    from .sources.layers import Layout
    from .streaming.progress import ProgressLog
    from .streaming.sinks import await_any

    trigger = {"processingTime": f"{args.every} seconds"} if args.every else None
    lines = landed_text_stream(spark, args.landing)
    with ProgressLog(spark, _report_batch):
        await_any(start_layers(spark, lines, Layout(args.root), trigger, trigger, args.files))
    return 0


def _report_batch(batch: dict) -> None:
    """One line for every micro-batch of the live job."""
    print("{query} batch {batch_id}: {rows_read} read, {rows_written} written, {rows_dropped_late} late, {trigger_ms} ms".format(**batch), flush=True)


if __name__ == "__main__":
    sys.exit(main())
