-- uses: word_window_count_stream
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY n DESC, word))::INT AS place, word, n
FROM word_window_count_stream
WHERE word <> ''
QUALIFY place <= 3
