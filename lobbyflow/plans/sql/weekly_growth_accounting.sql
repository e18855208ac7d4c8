-- uses: active_days, arrival_span
WITH weeks AS (
    SELECT *, week_start = min(week_start) OVER (PARTITION BY player_id) AS is_first
    FROM (SELECT DISTINCT player_id, event_day - (isodow(event_day) - 1)::INT AS week_start FROM active_days)
)
SELECT week_start,
       count(is_first) AS active,
       count(*) FILTER (is_first) AS first_time,
       count(is_first) FILTER (was_active) AS retained,
       count(*) FILTER (NOT is_first AND was_active IS NULL) AS came_back,
       count(*) FILTER (is_first IS NULL) AS lost
FROM weeks FULL JOIN (SELECT player_id, week_start + 7 AS week_start, true AS was_active FROM weeks) USING (player_id, week_start)
WHERE week_start <= (SELECT last_day FROM arrival_span)
GROUP BY week_start
