"""Replaces live Silver and Gold by a replay from Bronze while readers go on."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import dedup, enrich, quality
from ..sources.dated import DatedLayer
from .replay import replayed_metrics


def replace_by_replay(silver: DatedLayer, metrics: DatedLayer, bronze: DataFrame) -> Iterator[tuple[str, str]]:
    """Replays ``bronze`` and switches both layers to the result, one date after the other.

    Yields the layer and date of every switch.  The whole replay is written before the first date is
    switched, so a reader gets a date as it was or as it is replayed, wherever the job stops.  Run
    it again to complete it.  Dates that the replay no longer holds are removed."""
    rows = dedup.dedup_events(quality.valid_events(enrich.enrich_events(bronze)))
    new_silver = silver.stage(rows)
    new_metrics = metrics.stage(replayed_metrics(silver.staged(new_silver)).withColumn("computed_at", F.current_timestamp()))
    for name, layer, version in (("silver", silver, new_silver), ("gold", metrics, new_metrics)):
        for date in layer.switch(version, gone=layer.current()):
            yield name, date
