"""Dashboard health indicators as column expressions over the whole metrics table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Freshness thresholds in seconds: below the first is Healthy, below the second Warning.
FRESHNESS_HEALTHY_BELOW = 10
FRESHNESS_WARNING_BELOW = 30
# p95 processing-delay thresholds in seconds, read the same way.
LATENCY_HEALTHY_BELOW = 300
LATENCY_WARNING_BELOW = 900

UNKNOWN, HEALTHY, WARNING, CRITICAL = "Unknown", "Healthy", "Warning", "Critical"


def classify(value: Column, healthy_below: float, warning_below: float) -> Column:
    """'Unknown' for null, 'Healthy' below the first edge, 'Warning' below the second,
    otherwise 'Critical' (an exact edge is the worse label)."""
    return (
        F.when(value.isNull(), F.lit(UNKNOWN))
        .when(value < healthy_below, F.lit(HEALTHY))
        .when(value < warning_below, F.lit(WARNING))
        .otherwise(F.lit(CRITICAL))
    )


def freshness_status(
    gap_sec: Column,
    healthy_below: float = FRESHNESS_HEALTHY_BELOW,
    warning_below: float = FRESHNESS_WARNING_BELOW,
) -> Column:
    return classify(gap_sec, healthy_below, warning_below)


def latency_status(
    p95_sec: Column,
    healthy_below: float = LATENCY_HEALTHY_BELOW,
    warning_below: float = LATENCY_WARNING_BELOW,
) -> Column:
    return classify(p95_sec, healthy_below, warning_below)


def is_alerting(status: Column) -> Column:
    return status.isin(WARNING, CRITICAL)
