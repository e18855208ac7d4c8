WITH offsets AS (
    SELECT topic_partition, log_offset, count(*) - 1 AS extra_rows,
           lag(log_offset) OVER (PARTITION BY topic_partition ORDER BY log_offset) AS previous_offset
    FROM topic_records
    GROUP BY topic_partition, log_offset
)
SELECT topic_partition, previous_offset + 1 AS first_offset, log_offset - 1 AS last_offset,
       'missing' AS problem, 0::BIGINT AS extra_rows
FROM offsets
WHERE log_offset > previous_offset + 1
UNION ALL
SELECT topic_partition, min(log_offset), max(log_offset), 'reread', sum(extra_rows)::BIGINT
FROM (
    SELECT *, log_offset - row_number() OVER (PARTITION BY topic_partition ORDER BY log_offset) AS run
    FROM offsets
    WHERE extra_rows > 0
)
GROUP BY topic_partition, run
