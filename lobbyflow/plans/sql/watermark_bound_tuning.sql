-- uses: event_windows
WITH bounds AS (
    SELECT unnest([0, 1000, 2000, 5000, 10000, 30000, 60000, 300000, 3600000])::BIGINT AS bound_ms
), misses AS (
    SELECT bound_ms, record_id, count(*) FILTER (window_end <= newest_ms - bound_ms) AS missed
    FROM (SELECT record_id, window_end, newest_ms, unnest((SELECT list(bound_ms) FROM bounds)) AS bound_ms FROM event_windows)
    GROUP BY ALL
)
SELECT bound_ms, count(record_id) AS events,
       count(*) FILTER (missed > 0) AS late_events,
       count(*) FILTER (missed = 4) AS lost_events,
       coalesce(sum(missed), 0)::BIGINT AS missed_windows
FROM bounds LEFT JOIN misses USING (bound_ms)
GROUP BY bound_ms
