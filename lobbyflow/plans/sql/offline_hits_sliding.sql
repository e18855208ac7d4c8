-- uses: event_windows
SELECT DISTINCT window_start, player_id, window_end
FROM event_windows
WHERE event_type = 'OFFLINE'
