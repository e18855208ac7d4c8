-- uses: chat_words
SELECT *, (sum(new_words) OVER (ORDER BY received_day))::BIGINT AS vocabulary
FROM (
    SELECT received_day, count(*) AS words, count(DISTINCT word) AS distinct_words,
           count(DISTINCT word) FILTER (received_day = first_day) AS new_words
    FROM (
        SELECT *, min(received_day) OVER (PARTITION BY word) AS first_day
        FROM (SELECT word, make_timestamp(received_ms * 1000)::DATE AS received_day FROM chat_words WHERE word <> '')
    )
    GROUP BY received_day
)
