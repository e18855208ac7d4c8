-- uses: numbered_values
SELECT seq_no, stream_key, nth AS n, (sum(stream_value) OVER so_far)::DECIMAL(38, 0) AS total,
       (sum(stream_value) OVER so_far // nth)::BIGINT AS average
FROM numbered_values
WINDOW so_far AS (PARTITION BY stream_key ORDER BY seq_no)
