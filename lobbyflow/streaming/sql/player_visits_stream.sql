-- uses: player_sessions
SELECT player_id, visit_no, min(start_ms) AS start_ms, max(end_ms) AS end_ms, count(*) AS sessions,
       sum(duration_ms)::BIGINT AS play_ms
FROM (
    SELECT *, 1 + count(*) FILTER (break_ms > 60000) OVER (PARTITION BY player_id ORDER BY session_no) AS visit_no
    FROM (SELECT *, start_ms - lag(end_ms) OVER (PARTITION BY player_id ORDER BY session_no) AS break_ms FROM player_sessions)
)
GROUP BY player_id, visit_no
