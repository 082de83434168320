"""lakepulse: a Spark-native Bronze/Silver/Gold layer pipeline for retail sales events.

Raw JSON-lines events land in an append-only Bronze table, are enriched, validated,
quarantined and deduplicated into Silver, and are rolled up into per-minute throughput and
latency metrics (Gold) with event-time windows and watermarks.  Serving, health and data
check jobs read the stored layers.  Every transform is a plain ``DataFrame -> DataFrame``
function, so batch jobs and Structured Streaming queries share the same logic.
"""

__version__ = "0.1.0"
