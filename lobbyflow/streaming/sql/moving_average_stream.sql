-- uses: numbered_values
SELECT seq_no, stream_key, (sum(stream_value) OVER recent // 10)::BIGINT AS average,
       min(stream_value) OVER recent AS low, max(stream_value) OVER recent AS high
FROM numbered_values
WINDOW recent AS (PARTITION BY stream_key ORDER BY seq_no ROWS 9 PRECEDING)
QUALIFY nth >= 10
