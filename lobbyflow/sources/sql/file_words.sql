-- uses: file_lines
SELECT file_id, line_no, unnest(words) AS word, generate_subscripts(words, 1) AS word_no
FROM (SELECT *, string_split(rtrim(line, ' '), ' ') AS words FROM file_lines)
WHERE line = '' OR rtrim(line, ' ') <> ''
