-- Whether Gold counted every Silver row: one row per day found in either table.
SELECT coalesce(s.day, g.day) AS day,
       coalesce(silver_rows, 0) AS silver_rows,
       coalesce(gold_events, 0) AS gold_events,
       coalesce(silver_rows, 0) - coalesce(gold_events, 0) AS uncounted
FROM (SELECT event_date AS day, count(*) AS silver_rows FROM live_silver_events GROUP BY event_date) s
FULL JOIN (SELECT window_date AS day, CAST(sum(events_valid_count) AS BIGINT) AS gold_events
           FROM live_minute_metrics GROUP BY window_date) g ON s.day = g.day
ORDER BY day
