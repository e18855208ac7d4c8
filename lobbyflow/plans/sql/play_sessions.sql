-- uses: status_steps
SELECT record_id, player_id, event_day, event_time_ms AS start_ms, next_ms AS end_ms, next_ms - event_time_ms AS duration_ms
FROM status_steps
WHERE event_type = 'ONLINE' AND next_type = 'OFFLINE' AND next_ms - event_time_ms <= 86400000
