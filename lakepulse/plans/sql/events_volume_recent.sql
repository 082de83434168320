-- Window start and valid event count of the newest 60 metrics rows, however old.
SELECT window_start, events_valid_count
FROM minute_metrics
ORDER BY window_start DESC, computed_at DESC
LIMIT 60
