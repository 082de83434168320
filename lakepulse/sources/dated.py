"""Layers whose dates are replaced while readers go on.

Plain partition overwrites delete a date before its new rows are in place, so a job that stops in
between loses the date.  Here new rows are first written to a folder of their own, which no reader
looks at.  Then each date is switched to it by one empty marker file: a reader gets the old rows of a
date or the new ones, never a part and never both, whatever step a job stops at.

    <path>/_versions/version=<id>/event_date=2025-03-01/*.parquet
    <path>/_dates/event_date=2025-03-01~<number>~<replace | add>~<id>

Folders that no date points to any more are left for running readers; expire them by age.  One job at
a time may write to a layer.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .files import exists, mark, names_in

REPLACE, ADD, NOTHING = "replace", "add", "none"


def is_dated(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path.rstrip('/')}/_dates")


class DatedLayer:
    """A table partitioned by a date column, every date with its own current folders."""

    def __init__(self, spark: SparkSession, path: str, column: str | None = None, schema: StructType | None = None):
        """``column`` is needed to write and ``schema`` to read a layer that may be empty."""
        self.spark, self.path, self.column, self.schema = spark, path.rstrip("/"), column, schema

    # ---- what readers see

    def _marks(self) -> dict[str, list[tuple[int, str, str]]]:
        found: dict[str, list[tuple[int, str, str]]] = {}
        for name in names_in(self.spark, f"{self.path}/_dates"):
            date, number, kind, version = name.split("~")
            found.setdefault(date, []).append((int(number), kind, version))
        return found

    def current(self) -> dict[str, list[str]]:
        """The versions that make up each date (``event_date=2025-03-01``); removed dates have none."""
        dates = {}
        for date, marks in self._marks().items():
            versions: list[str] = []
            for _, kind, version in sorted(marks):
                versions = [*(versions if kind == ADD else []), *([version] if version != NOTHING else [])]
            dates[date] = versions
        return {date: versions for date, versions in dates.items() if versions}

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            if self.schema is None:
                raise RuntimeError(f"no data files in {self.path}; start the upstream job first")
            return self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        reader = self.spark.read.option("basePath", f"{self.path}/_versions")
        if self.schema is None:
            return reader.parquet(*folders).drop("version")
        fields = [f for f in self.schema.fields if f.name != self.column] + [f for f in self.schema.fields if f.name == self.column]
        return reader.schema(StructType(fields)).parquet(*folders)

    def _folder(self, version: str, date: str) -> str:
        return f"{self.path}/_versions/version={version}/{date}"

    def with_files(self) -> DataFrame:
        """The current rows with the size and path of the file each lies in (``_file, _bytes``)."""
        rows = self._read([self._folder(v, date) for date, versions in sorted(self.current().items()) for v in versions])
        names = self.schema.fieldNames() if self.schema else [c for c in rows.columns if c != "version"]
        if not self.current():
            return rows.withColumns({"_file": F.lit("").cast("string"), "_bytes": F.lit(0).cast("long")})
        return rows.select(*names, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_bytes"))

    def read(self, only: Iterable[str] | None = None) -> DataFrame:
        """The current rows of every date, or of those named (``event_date=2025-03-01``)."""
        dates = self.current()
        chosen = sorted(dates if only is None else set(only) & set(dates))
        rows = self._read([self._folder(v, date) for date in chosen for v in dates[date]])
        return rows.select(*(self.schema.fieldNames() if self.schema else rows.columns))

    # ---- writing

    def stage(self, rows: DataFrame, clustered: bool = False, load: str = "") -> str:
        """Writes rows where no reader sees them yet and returns their version.

        Rows are gathered by date first unless they come ``clustered`` as they shall lie in files."""
        version = f"{load}{uuid.uuid4().hex[:16]}"
        if not clustered:
            rows = rows.hint("rebalance", self.column)
        rows.write.partitionBy(self.column).parquet(f"{self.path}/_versions/version={version}")
        return version

    def staged(self, version: str) -> DataFrame:
        """The rows of one version, current or not."""
        rows = self._read([self._folder(version, date) for date in self._dates_of(version)])
        return rows.select(*(self.schema.fieldNames() if self.schema else rows.columns))

    def _dates_of(self, version: str) -> list[str]:
        return [n for n in names_in(self.spark, f"{self.path}/_versions/version={version}") if "=" in n]

    def switch(self, version: str, gone: Iterable[str] = ()) -> Iterator[str]:
        """Makes a version's dates current, one after the other, and yields each when it is.

        ``gone`` names further dates, which lose their rows.  Stopping between two dates is safe; a date
        already switched to the version stays as it is."""
        marks = self._marks()
        dates = self._dates_of(version)
        for date, target in [*((d, version) for d in dates), *((d, NOTHING) for d in sorted(set(gone) - set(dates)))]:
            last = max(marks.get(date, []), default=(0, "", ""))
            if last[2] != target:
                self._mark(date, last[0] + 1, REPLACE, target)
            yield date

    def _mark(self, date: str, number: int, kind: str, version: str) -> None:
        mark(self.spark, f"{self.path}/_dates/{date}~{number:08d}~{kind}~{version}")

    def replace(self, rows: DataFrame, gone: Iterable[str] = ()) -> None:
        """Gives the dates of ``rows`` these rows alone, and the dates in ``gone`` none."""
        for _ in self.switch(self.stage(rows), gone):
            pass

    def append(self, rows: DataFrame, clustered: bool = False) -> None:
        """Adds rows to their dates."""
        self.load_once(rows, "", ADD, clustered)

    def load_once(self, rows: DataFrame, load: str, kind: str, clustered: bool = False) -> None:
        """Adds rows to their dates or replaces these by them, once for every named ``load``.

        A load that is repeated after a failure goes only to the dates that it had not reached."""
        name = f"{load}-" if load else ""
        version, marks = self.stage(rows, clustered, name), self._marks()
        for date in self._dates_of(version):
            numbers = marks.get(date, [])
            if not load or not any(v.startswith(name) for _, _, v in numbers):
                self._mark(date, max(numbers, default=(0,))[0] + 1, kind, version)
