SELECT file_id, line_no::INT AS line_no, regexp_replace(piece, '\r\z', '') AS line
FROM (
    SELECT file_id, len(pieces) AS last_no, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS line_no
    FROM (SELECT file_id, string_split(content, chr(10)) AS pieces FROM text_files)
)
WHERE line_no < last_no OR piece <> ''
