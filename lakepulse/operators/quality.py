"""Validation rules, the valid/quarantine split and reject reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import ENRICHED_COLUMNS, QUARANTINE_COLUMNS

# Channels a valid event may carry, compared exactly (case and white space matter).
ALLOWED_CHANNELS = ("web", "mobile", "store")

# Reject reasons in report order.
REJECT_REASONS = (
    "event_id_null",
    "event_ts_null",
    "store_id_null",
    "sku_null",
    "qty_null",
    "price_null",
    "qty_not_positive",
    "price_not_positive",
    "channel_invalid",
)


def rule_failures(
    allowed_channels: tuple[str, ...] = ALLOWED_CHANNELS,
    require_event_id: bool = True,
) -> list[tuple[str, Column]]:
    """(reason, failed) for each rule; every ``failed`` is a non-null boolean, so a row
    always lands on exactly one side of the split (a null channel fails, it is not lost).

    Spark orders NaN above every number, so a NaN price passes ``price > 0``."""
    c = F.col
    rules = [
        ("event_id_null", c("event_id").isNull()),
        ("event_ts_null", c("event_ts").isNull()),
        ("store_id_null", c("store_id").isNull()),
        ("sku_null", c("sku").isNull()),
        ("qty_null", c("qty").isNull()),
        ("price_null", c("price").isNull()),
        ("qty_not_positive", c("qty").isNotNull() & ~(c("qty") > 0)),
        ("price_not_positive", c("price").isNotNull() & ~(c("price") > 0)),
        ("channel_invalid", ~F.coalesce(c("channel").isin(*allowed_channels), F.lit(False))),
    ]
    if not require_event_id:
        rules = rules[1:]
    return rules


def is_valid(allowed_channels: tuple[str, ...] = ALLOWED_CHANNELS, require_event_id: bool = True) -> Column:
    failed = [cond for _, cond in rule_failures(allowed_channels, require_event_id)]
    any_failed = failed[0]
    for cond in failed[1:]:
        any_failed = any_failed | cond
    return ~any_failed


def reject_reasons(allowed_channels: tuple[str, ...] = ALLOWED_CHANNELS) -> Column:
    """The failed rules of a row, each once, in report order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rule_failures(allowed_channels)]))


def valid_events(enriched: DataFrame, allowed_channels: tuple[str, ...] = ALLOWED_CHANNELS) -> DataFrame:
    """Enriched rows passing every rule, without deduplication."""
    return enriched.where(is_valid(allowed_channels)).select(*ENRICHED_COLUMNS)


def quarantine_events(enriched: DataFrame, allowed_channels: tuple[str, ...] = ALLOWED_CHANNELS) -> DataFrame:
    """Enriched rows failing at least one rule, with ``reject_reasons``."""
    return (
        enriched.where(~is_valid(allowed_channels))
        .withColumn("reject_reasons", reject_reasons(allowed_channels))
        .select(*QUARANTINE_COLUMNS)
    )


def spelled_channel() -> Column:
    """The channel without white space around it, in lower case."""
    return F.lower(F.btrim("channel", F.lit(" \t\r\n")))


def is_recoverable(allowed_channels: tuple[str, ...] = ALLOWED_CHANNELS) -> Column:
    """True for a quarantined row whose only fault is how its channel is spelled."""
    only = (F.size("reject_reasons") == 1) & (F.col("reject_reasons")[0] == "channel_invalid")
    return F.coalesce(only & spelled_channel().isin(*allowed_channels), F.lit(False))


def recoverable_events(quarantined: DataFrame, allowed_channels: tuple[str, ...] = ALLOWED_CHANNELS) -> DataFrame:
    """The recoverable rows of a quarantine, with their channel put right."""
    return quarantined.where(is_recoverable(allowed_channels)).withColumn("channel", spelled_channel()).select(*ENRICHED_COLUMNS)
