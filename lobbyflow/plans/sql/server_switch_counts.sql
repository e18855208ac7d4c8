-- uses: status_steps
SELECT from_partition, topic_partition AS to_partition, count(*) AS switches, count(DISTINCT player_id) AS players,
       count(*) FILTER (previous_type = 'OFFLINE' AND event_time_ms - previous_ms <= 60000) AS failovers
FROM (
    SELECT *, lag(topic_partition) OVER own AS from_partition, lag(event_time_ms) OVER own AS previous_ms
    FROM status_steps
    WINDOW own AS (PARTITION BY player_id ORDER BY event_time_ms, record_id)
)
WHERE event_type = 'ONLINE' AND topic_partition <> from_partition
GROUP BY ALL
