-- uses: play_sessions
SELECT event_day, (row_number() OVER (PARTITION BY event_day ORDER BY sum(duration_ms) DESC, player_id))::INT AS place,
       player_id, sum(duration_ms)::BIGINT AS play_ms, count(*) AS sessions
FROM play_sessions
GROUP BY event_day, player_id
QUALIFY place <= 10
