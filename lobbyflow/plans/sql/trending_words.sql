-- uses: chat_words
WITH hourly AS (
    SELECT floor(received_ms / 3600000)::BIGINT * 3600000 AS hour_start, word, count(*) AS n
    FROM chat_words
    WHERE word <> ''
    GROUP BY ALL
), earlier AS (
    SELECT hour_start + unnest(range(1, 25)) * 3600000 AS hour_start, word, n FROM hourly
), compared AS (
    SELECT hour_start, word, n, coalesce(m, 0)::BIGINT AS m, coalesce(all_m, 0) AS all_m,
           sum(n) OVER (PARTITION BY hour_start) AS all_n
    FROM hourly
    LEFT JOIN (SELECT hour_start, word, sum(n) AS m FROM earlier GROUP BY ALL) USING (hour_start, word)
    LEFT JOIN (SELECT hour_start, sum(n) AS all_m FROM earlier GROUP BY ALL) USING (hour_start)
)
SELECT hour_start, word, n, m, (n * (all_m + 1)) / (all_n * (m + 1)) AS lift
FROM compared
WHERE n >= 5 AND n * (all_m + 1) >= 5 * all_n * (m + 1)
