-- uses: status_steps, arrival_span
SELECT record_id, player_id, event_time_ms + 21600000 AS deadline_ms, next_ms AS next_event_ms
FROM status_steps
WHERE event_type = 'ONLINE'
  AND event_time_ms + 21600000 <= (SELECT last_ms FROM arrival_span)
  AND (next_ms IS NULL OR next_ms > event_time_ms + 21600000)
