"""Alarms for stores that have gone silent, raised while the silence lasts."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SILENCE_MINUTES = 120
ALARM_SCHEMA = "store_id int, silent_since timestamp, alarm_at timestamp"
_EPOCH = pd.Timestamp(0)


def signs_of_life(events: DataFrame) -> DataFrame:
    """``store_id, _ingest_ts``, each pair once per batch that a task reads.

    A busy store sends many rows of one arrival time; they are merged before they are gathered by
    store.  Rows without a store stay, as they too show what time it is."""
    pairs = events.select("store_id", F.col("_ingest_ts").alias("seen_at")).where(F.col("_ingest_ts").isNotNull())
    return pairs.mapInPandas(lambda parts: (part.drop_duplicates() for part in parts), pairs.schema)


def silence_alarms(events: DataFrame, minutes: int = SILENCE_MINUTES) -> DataFrame:
    """One row per silence of a store: more than ``minutes`` without a row after one of its rows.

    Reads a stream in the order of arrival, the only clock.  Each store keeps the time of its last row
    and a timer.  The alarm is raised as soon as any row shows that the time has passed, to the
    millisecond, and the store is then forgotten until it returns."""
    allowed = dt.timedelta(minutes=minutes)

    def watch(key, parts, state):
        silences = []
        if state.hasTimedOut:
            silences.append(_EPOCH + pd.Timedelta(state.get[0], "us"))
            state.remove()
        else:
            seen = pd.concat([part["seen_at"] for part in parts])
            if pd.notna(key[0]):
                if state.exists:
                    before = _EPOCH + pd.Timedelta(state.get[0], "us")
                    seen = pd.concat([pd.Series([before]), seen[seen >= before]])
                seen = seen.drop_duplicates().sort_values()
                silences = list(seen[(seen.shift(-1) - seen) > allowed])
                last = seen.iloc[-1]
                state.update(((last - _EPOCH) // pd.Timedelta(1, "us"),))
                state.setTimeoutTimestamp(max(int((last + allowed - _EPOCH) // pd.Timedelta(1, "ms")), state.getCurrentWatermarkMs() + 1))
        if silences:
            since = pd.Series(silences, dtype="datetime64[ns]")
            yield pd.DataFrame({"store_id": pd.Series([key[0]] * len(since), dtype="Int32"), "silent_since": since, "alarm_at": since + allowed})

    clock = signs_of_life(events).withWatermark("seen_at", "0 seconds")
    return clock.groupBy("store_id").applyInPandasWithState(watch, ALARM_SCHEMA, "last_seen long", "append", "EventTimeTimeout")
