-- uses: active_days
SELECT *, daily_players / monthly_players AS stickiness
FROM (
    SELECT event_day + age AS event_day,
           count(DISTINCT player_id) FILTER (age = 0) AS daily_players,
           count(DISTINCT player_id) FILTER (age < 7) AS weekly_players,
           count(DISTINCT player_id) AS monthly_players
    FROM (SELECT *, unnest(range(28))::INT AS age FROM active_days)
    GROUP BY 1
)
WHERE daily_players > 0
