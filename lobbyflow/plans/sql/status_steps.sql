-- uses: player_events
-- Logins and logouts with their neighbours in the player's own order.
SELECT *,
       lag(event_type) OVER own AS previous_type,
       lead(event_type) OVER own AS next_type,
       lead(event_time_ms) OVER own AS next_ms
FROM player_events
WHERE event_type <> 'REGISTERED'
WINDOW own AS (PARTITION BY player_id ORDER BY event_time_ms, record_id)
