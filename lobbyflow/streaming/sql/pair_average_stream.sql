-- uses: numbered_values
SELECT stream_key, (nth + 1) // 2 AS pair_no, max(seq_no) AS seq_no, (sum(stream_value) // 2)::BIGINT AS average
FROM numbered_values
GROUP BY stream_key, pair_no
HAVING count(*) = 2
