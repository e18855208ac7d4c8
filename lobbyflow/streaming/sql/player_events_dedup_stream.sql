-- uses: player_events
SELECT min(record_id) AS record_id, record_name, event_time_ms, player_id FROM player_events GROUP BY ALL
