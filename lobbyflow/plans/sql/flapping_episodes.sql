-- uses: event_windows
WITH flapping AS (
    SELECT player_id, window_start, window_end,
           lag(window_end) OVER (PARTITION BY player_id ORDER BY window_start) AS previous_end
    FROM event_windows
    WHERE event_type = 'OFFLINE'
    GROUP BY player_id, window_start, window_end
    HAVING count(DISTINCT event_time_ms) >= 3
), episodes AS (
    SELECT player_id, min(window_start) AS start_ms, max(window_end) AS end_ms, count(*) AS windows
    FROM (
        SELECT *, count(*) FILTER (window_start > previous_end) OVER (PARTITION BY player_id ORDER BY window_start) AS run
        FROM flapping
    )
    GROUP BY player_id, run
)
SELECT player_id, start_ms, end_ms, windows, count(DISTINCT event_time_ms) AS disconnects
FROM episodes JOIN player_events USING (player_id)
WHERE event_type = 'OFFLINE' AND event_time_ms >= start_ms AND event_time_ms < end_ms
GROUP BY ALL
