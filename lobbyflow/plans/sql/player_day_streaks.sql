-- uses: active_days
WITH streaks AS (
    SELECT player_id, count(*) AS days, min(event_day) AS first_day
    FROM (SELECT *, event_day - (row_number() OVER (PARTITION BY player_id ORDER BY event_day))::INT AS run FROM active_days)
    GROUP BY player_id, run
)
SELECT player_id, sum(days)::BIGINT AS active_days, count(*) AS streaks, max(days) AS longest_days,
       first(first_day ORDER BY days DESC, first_day) AS longest_start
FROM streaks
GROUP BY player_id
