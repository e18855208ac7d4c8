WITH arrivals AS (
    SELECT topic_partition, log_offset, floor(epoch_us(arrived_at) / 3600000000)::BIGINT * 3600000 AS arrival_hour
    FROM topic_records
), hours AS (
    SELECT topic_partition,
           unnest(generate_series(min(arrival_hour), (SELECT max(arrival_hour) FROM arrivals), 3600000)) AS hour_start
    FROM arrivals
    GROUP BY topic_partition
), ends AS (
    SELECT topic_partition, hour_start, min(log_offset) AS first_offset, max(log_offset) + 1 AS end_offset
    FROM hours JOIN arrivals USING (topic_partition)
    WHERE arrival_hour <= hour_start
    GROUP BY ALL
), positions AS (
    SELECT *, (
        SELECT last(next_offset ORDER BY commit_id)
        FROM consumer_commits
        WHERE group_name = readers.group_name AND topic_partition = ends.topic_partition
              AND epoch_us(committed_at) < (hour_start + 3600000) * 1000
    ) AS committed_offset
    FROM ends, (SELECT DISTINCT group_name FROM consumer_commits) AS readers
)
SELECT group_name, topic_partition, hour_start, committed_offset, end_offset,
       greatest(end_offset - coalesce(committed_offset, first_offset), 0) AS behind
FROM positions
