-- uses: chat_words
SELECT window_start, word, window_start + 20000 AS window_end, count(*) AS n,
       'Word: ' || word || '; Window: ' || window_start || ' - ' || (window_start + 20000) || '; count: ' || count(*) AS message
FROM (SELECT floor(received_ms / 20000)::BIGINT * 20000 AS window_start, word FROM chat_words)
GROUP BY window_start, word
