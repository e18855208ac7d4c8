-- uses: file_words
SELECT word, count(*) AS n, count(DISTINCT file_id) AS files
FROM file_words
WHERE file_id IN (SELECT last(file_id ORDER BY uploaded_at, file_id) FROM text_files GROUP BY file_path)
GROUP BY word
