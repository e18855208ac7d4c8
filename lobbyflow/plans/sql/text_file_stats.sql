-- uses: file_words
SELECT file_id, coalesce(lines, 0) AS lines, coalesce(words, 0) AS words, coalesce(empty_words, 0) AS empty_words,
       coalesce(distinct_words, 0) AS distinct_words, coalesce(longest_line, 0) AS longest_line
FROM text_files
LEFT JOIN (SELECT file_id, count(*) AS lines, max(length(line)) AS longest_line FROM file_lines GROUP BY file_id) USING (file_id)
LEFT JOIN (
    SELECT file_id, count(*) AS words, count(*) FILTER (word = '') AS empty_words,
           count(DISTINCT nullif(word, '')) AS distinct_words
    FROM file_words
    GROUP BY file_id
) USING (file_id)
