-- uses: chat_lines
SELECT received_at, received_ms, unnest(string_split(rtrim(line, ' '), ' ')) AS word
FROM chat_lines
WHERE line = '' OR rtrim(line, ' ') <> ''
