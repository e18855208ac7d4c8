-- uses: status_steps
SELECT player_id, events, registered_ms, event_type AS status, event_time_ms AS status_ms
FROM (
    SELECT player_id, count(*) AS events, min(event_time_ms) FILTER (event_type = 'REGISTERED') AS registered_ms
    FROM player_events
    GROUP BY player_id
)
LEFT JOIN (SELECT * FROM status_steps WHERE next_type IS NULL) USING (player_id)
