"""Content fingerprint of a sales event, the documented fallback identity for dedup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator placed between the fingerprinted fields.
FINGERPRINT_SEPARATOR = "||"


def price_text(price: Column) -> Column:
    """The shortest decimal that reads back as the same double: '5.0', '0.0005', '1.0E7'.

    Spark writes values below 0.001 with an exponent; those are spelled out."""
    text = price.cast("string")
    digits = F.regexp_replace(F.regexp_extract(text, r"^-?(\d\.\d+)E-", 1), r"\.(0$)?", "")
    zeros = F.repeat(F.lit("0"), F.regexp_extract(text, r"E-(\d+)$", 1).try_cast("int") - 1)
    small = F.concat(F.when(price < 0, F.lit("-0.")).otherwise(F.lit("0.")), zeros, digits)
    return F.when(text.contains("E-"), small).otherwise(text)


def content_fingerprint(
    store_id: Column | None = None,
    sku: Column | None = None,
    channel: Column | None = None,
    event_ts: Column | None = None,
    price: Column | None = None,
    qty: Column | None = None,
) -> Column:
    """Lower-case hex SHA-256 of store, SKU, channel, event time, price and qty as texts
    joined by '||', nulls skipped.  The texts are Spark's casts under a UTC session: the
    timestamp as 'YYYY-MM-DD HH:MM:SS[.fraction]', the price as :func:`price_text`."""
    parts = [
        (store_id if store_id is not None else F.col("store_id")).cast("string"),
        sku if sku is not None else F.col("sku"),
        channel if channel is not None else F.col("channel"),
        (event_ts if event_ts is not None else F.col("event_ts")).cast("string"),
        price_text(price if price is not None else F.col("price")),
        (qty if qty is not None else F.col("qty")).cast("string"),
    ]
    return F.sha2(F.concat_ws(FINGERPRINT_SEPARATOR, *parts), 256)
