-- uses: player_events
WITH logins AS (SELECT * FROM player_events WHERE event_type = 'ONLINE')
SELECT least(earlier.player_id, later.player_id) AS low, greatest(earlier.player_id, later.player_id) AS high
FROM logins AS earlier
JOIN logins AS later ON later.event_time_ms BETWEEN earlier.event_time_ms AND earlier.event_time_ms + 5000
WHERE earlier.topic_partition = later.topic_partition AND earlier.player_id <> later.player_id
GROUP BY low, high
HAVING count(DISTINCT earlier.event_day) >= 3
