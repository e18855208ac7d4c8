-- uses: player_events
-- Each event once for each of its four windows, with the greatest event time that arrived before it.
SELECT *, window_start + 20000 AS window_end
FROM (
    SELECT *, (floor(event_time_ms / 5000)::BIGINT - unnest([0, 1, 2, 3])) * 5000 AS window_start
    FROM (
        SELECT *, max(event_time_ms) OVER (ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_ms
        FROM player_events
    )
)
