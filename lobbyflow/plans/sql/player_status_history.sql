-- uses: status_steps
SELECT player_id, version, event_type AS status, min(event_time_ms) AS valid_from_ms,
       lead(min(event_time_ms)) OVER (PARTITION BY player_id ORDER BY version) AS valid_to_ms,
       count(*) AS events
FROM (
    SELECT *, count(*) FILTER (previous_type IS DISTINCT FROM event_type)
                  OVER (PARTITION BY player_id ORDER BY event_time_ms, record_id) AS version
    FROM status_steps
)
GROUP BY player_id, version, event_type
