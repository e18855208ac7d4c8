-- uses: registered_players
WITH logins AS (
    SELECT player_id, event_time_ms, registered_ms, min(event_time_ms) OVER (PARTITION BY player_id) AS first_ms
    FROM player_events JOIN registered_players USING (player_id)
    WHERE event_type = 'ONLINE' AND event_time_ms >= registered_ms
), prompt AS (
    SELECT player_id, first_ms - registered_ms AS wait_ms,
           bool_or(event_time_ms - first_ms BETWEEN 86400000 AND 604800000) AS came_back
    FROM logins
    WHERE first_ms - registered_ms <= 86400000
    GROUP BY ALL
)
SELECT cohort_day, count(*) AS registered, count(wait_ms) AS logged_in, count(*) FILTER (came_back) AS returned,
       list(wait_ms ORDER BY wait_ms NULLS LAST)[(count(wait_ms) + 1) // 2] AS median_wait_ms
FROM registered_players LEFT JOIN prompt USING (player_id)
GROUP BY cohort_day
