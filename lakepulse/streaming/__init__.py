"""Structured Streaming queries for each layer: Bronze ingest, Silver with quarantine and
watermarked dedup, and the four Gold per-minute tables in append mode.

Every query writes append-only Parquet with its own checkpoint, so a restart continues with
no lost or repeated rows.  Triggers are arguments: a processing-time trigger for live runs,
``availableNow`` for replays and tests (it also runs the final batch that advances the
watermark)."""
