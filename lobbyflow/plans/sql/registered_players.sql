-- uses: player_events
SELECT player_id, min(event_time_ms) AS registered_ms, min(event_day) AS cohort_day
FROM player_events
WHERE event_type = 'REGISTERED'
GROUP BY player_id
