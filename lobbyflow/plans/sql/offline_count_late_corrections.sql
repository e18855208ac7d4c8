-- uses: event_windows
WITH hits AS (
    SELECT player_id, window_end, bool_or(newest_ms IS NULL OR window_end > newest_ms - 2000) AS live
    FROM event_windows
    WHERE event_type = 'OFFLINE'
    GROUP BY ALL
)
SELECT window_start, window_start + 20000 AS window_end, count(*) FILTER (live) AS live_n, count(*) AS full_n
FROM (SELECT live, (floor((window_end - 1) / 5000)::BIGINT - unnest([0, 1, 2, 3])) * 5000 AS window_start FROM hits)
GROUP BY window_start
HAVING live_n < full_n
