-- uses: file_words
SELECT word, count(*) AS n FROM file_words GROUP BY word
