-- uses: player_events, chat_lines
WITH minutes AS (
    SELECT floor(received_ms / 60000)::BIGINT * 60000 AS minute_start, count(*) AS lines FROM chat_lines GROUP BY 1
), levels AS (
    SELECT arrived_ms, (sum(sum(online_step)) OVER (ORDER BY arrived_ms))::BIGINT AS balance FROM player_events GROUP BY 1
)
SELECT minute_start, lines, coalesce(balance, 0) AS online, if(balance > 0, lines / balance, NULL) AS lines_per_player
FROM minutes ASOF LEFT JOIN levels ON minute_start + 60000 > arrived_ms
