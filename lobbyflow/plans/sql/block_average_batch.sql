-- uses: numbered_values
SELECT stream_key, (nth + 4) // 5 AS block_no, count(*)::INT AS n, max(seq_no) AS last_seq_no,
       sum(stream_value)::DECIMAL(38, 0) AS total,
       if(count(*) = 5, sum(stream_value) // 5, NULL)::BIGINT AS average
FROM numbered_values
GROUP BY stream_key, block_no
