-- uses: play_sessions
SELECT record_id, player_id, row_number() OVER (PARTITION BY player_id ORDER BY start_ms, record_id) AS session_no,
       start_ms, end_ms, duration_ms
FROM play_sessions
