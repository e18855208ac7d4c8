SELECT *, row_number() OVER (PARTITION BY stream_key ORDER BY seq_no) AS nth
FROM (SELECT DISTINCT * FROM keyed_values WHERE stream_key IS NOT NULL AND stream_value IS NOT NULL)
