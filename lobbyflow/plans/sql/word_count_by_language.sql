WITH pieces AS (
    SELECT doc_id, lang, len(parts) AS last_no, unnest(parts) AS piece, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, coalesce(lang, 'unknown') AS lang, string_split(text, chr(10)) AS parts FROM documents)
), words AS (
    SELECT doc_id, lang, unnest(string_split(rtrim(line, ' '), ' ')) AS word
    FROM (SELECT *, regexp_replace(piece, '\r\z', '') AS line FROM pieces WHERE line_no < last_no OR piece <> '')
    WHERE line = '' OR rtrim(line, ' ') <> ''
)
SELECT lang, word, count(*) AS n, count(DISTINCT doc_id) AS docs FROM words GROUP BY ALL
