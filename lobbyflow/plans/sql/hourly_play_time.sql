-- uses: play_sessions
SELECT hour_start, sum(overlap_ms)::BIGINT AS play_ms, count(DISTINCT player_id) AS players,
       sum(overlap_ms) / 3600000 AS avg_online
FROM (
    SELECT *, least(end_ms, hour_start + 3600000) - greatest(start_ms, hour_start) AS overlap_ms
    FROM (SELECT *, (floor(start_ms / 3600000)::BIGINT + unnest(range(25))) * 3600000 AS hour_start FROM play_sessions)
)
WHERE overlap_ms > 0
GROUP BY hour_start
