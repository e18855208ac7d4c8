-- uses: player_events, chat_words
WITH worst AS (
    SELECT floor(event_time_ms / 60000)::BIGINT * 60000 AS minute_start, count(DISTINCT player_id) AS players
    FROM player_events
    WHERE event_type = 'OFFLINE'
    GROUP BY 1
    ORDER BY players DESC, minute_start
    LIMIT 20
), overall AS (
    SELECT word, count(*) AS t, sum(count(*)) OVER () AS all_t FROM chat_words WHERE word <> '' GROUP BY word
), nearby AS (
    SELECT minute_start, players, word, count(*) AS n, sum(count(*)) OVER (PARTITION BY minute_start) AS all_n
    FROM worst JOIN chat_words ON received_ms >= minute_start AND received_ms < minute_start + 180000
    WHERE word <> ''
    GROUP BY minute_start, players, word
)
SELECT minute_start, (row_number() OVER (PARTITION BY minute_start ORDER BY n * all_t - t * all_n DESC, word))::INT AS place,
       players, word, n
FROM nearby JOIN overall USING (word)
QUALIFY place <= 5
