-- uses: player_events
SELECT DISTINCT player_id, event_day FROM player_events WHERE event_type = 'ONLINE'
