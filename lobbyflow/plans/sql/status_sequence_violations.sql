-- uses: status_steps
WITH first_registrations AS (
    SELECT player_id, min((event_time_ms, record_id)) AS registered
    FROM player_events
    WHERE event_type = 'REGISTERED'
    GROUP BY player_id
)
SELECT record_id, if(event_type = 'REGISTERED', 'repeated_registration', 'before_registration') AS violation, player_id
FROM player_events JOIN first_registrations USING (player_id)
WHERE if(event_type = 'REGISTERED', (event_time_ms, record_id) > registered, (event_time_ms, record_id) < registered)
UNION ALL
SELECT record_id, 'double_' || lower(event_type), player_id FROM status_steps WHERE previous_type = event_type
UNION ALL
SELECT record_id, 'offline_first', player_id FROM status_steps WHERE previous_type IS NULL AND event_type = 'OFFLINE'
