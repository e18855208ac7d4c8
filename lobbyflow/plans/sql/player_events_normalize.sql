-- uses: player_events
SELECT record_id, make_timestamp(event_time_ms * 1000) AS event_time, event_type, player_id
FROM player_events
