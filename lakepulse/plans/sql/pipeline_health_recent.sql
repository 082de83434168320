-- Health of the newest 60 metrics rows however old: the mean delay rounded to 2 places and
-- the whole seconds from the latest event to emission (epoch seconds rounded down first).
SELECT window_start,
       window_end,
       events_valid_count,
       round(avg_processing_delay_sec, 2) AS avg_processing_delay_sec,
       p95_processing_delay_sec,
       latest_event_ts_seen,
       computed_at,
       unix_seconds(computed_at) - unix_seconds(latest_event_ts_seen) AS freshness_gap_sec
FROM minute_metrics
ORDER BY window_start DESC, computed_at DESC
LIMIT 60
