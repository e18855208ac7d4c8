-- uses: classified_records, play_sessions
SELECT actions.record_id, record_name, lower(actions.player_id) AS player_id,
       play_sessions.record_id AS session_record_id, event_time_ms - start_ms AS since_login_ms
FROM classified_records AS actions
LEFT JOIN play_sessions
    ON play_sessions.player_id = lower(actions.player_id) AND start_ms <= event_time_ms AND event_time_ms < end_ms
WHERE record_name IN ('MatchJoined', 'ItemBought') AND reason = 'unknown_type'
