-- uses: file_words
SELECT word, file_id, count(*) AS n, list(DISTINCT line_no ORDER BY line_no) AS line_numbers,
       count(*) OVER (PARTITION BY word) AS files
FROM file_words
WHERE word <> ''
GROUP BY word, file_id
