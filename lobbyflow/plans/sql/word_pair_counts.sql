-- uses: file_words
WITH pairs AS (
    SELECT word AS first_word, lead(word) OVER (PARTITION BY file_id, line_no ORDER BY word_no) AS second_word
    FROM file_words
    WHERE word <> ''
)
SELECT first_word, second_word, n,
       n * sum(n) OVER () / (sum(n) OVER (PARTITION BY first_word) * sum(n) OVER (PARTITION BY second_word)) AS lift
FROM (SELECT *, count(*) AS n FROM pairs WHERE second_word IS NOT NULL GROUP BY ALL)
QUALIFY n >= 5
