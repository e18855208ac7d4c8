-- uses: play_sessions
WITH steps AS (
    SELECT start_ms AS at_ms, 1 AS step FROM play_sessions
    UNION ALL SELECT end_ms, -1 FROM play_sessions
    UNION ALL SELECT floor(end_ms / 86400000)::BIGINT * 86400000, 0 FROM play_sessions
), levels AS (
    SELECT at_ms, (sum(sum(step)) OVER (ORDER BY at_ms))::BIGINT AS covering FROM steps GROUP BY at_ms
)
SELECT make_timestamp(at_ms * 1000)::DATE AS event_day, max(covering) AS peak,
       first(at_ms ORDER BY covering DESC, at_ms) AS peak_at_ms
FROM levels
WHERE covering > 0
GROUP BY event_day
