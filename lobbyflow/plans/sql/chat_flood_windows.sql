-- uses: chat_lines
SELECT window_start, line, count(*) AS copies, count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS share
FROM (SELECT floor(received_ms / 20000)::BIGINT * 20000 AS window_start, line FROM chat_lines)
GROUP BY window_start, line
QUALIFY copies >= 5
