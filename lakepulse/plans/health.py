"""Health report of the newest Gold windows, computed in batch from Bronze sales events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import dedup, enrich, quality, serving, windows

# Emission lag used when metrics are rebuilt with a reproducible clock: a window's row is
# taken as emitted this many seconds after the window ends (the Gold watermark delay).
EMISSION_LAG_SEC = 120


def health_from_bronze(bronze: DataFrame, rows: int = serving.SAVED_REPORT_ROWS) -> DataFrame:
    """Validate, deduplicate (earliest arrival per id), roll up per minute with the exact
    p95 and a reproducible emission time, and report the newest ``rows`` windows."""
    silver = dedup.dedup_events(quality.valid_events(enrich.enrich_events(bronze)))
    metrics = windows.pipeline_metrics_per_minute(
        silver.select("event_ts", "processing_delay_sec"),
        computed_at=F.col("window_end") + F.make_dt_interval(secs=F.lit(EMISSION_LAG_SEC)),
        exact_p95=True,
    )
    return serving.recent_health(metrics, rows)
