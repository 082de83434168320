-- Mean (rounded to 2 places) and p95 processing delay of every metrics row, oldest first.
SELECT window_start,
       round(avg_processing_delay_sec, 2) AS avg_processing_delay_sec,
       p95_processing_delay_sec
FROM minute_metrics
ORDER BY window_start, computed_at
