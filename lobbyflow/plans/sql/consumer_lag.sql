-- uses: committed_positions
SELECT group_name, topic_partition, committed_offset,
       max(log_offset) + 1 AS end_offset,
       count(DISTINCT log_offset) FILTER (log_offset >= committed_offset OR committed_offset IS NULL) AS unread,
       min(arrived_at) FILTER (log_offset >= committed_offset OR committed_offset IS NULL) AS oldest_unread_at
FROM (SELECT *, unnest((SELECT list(DISTINCT group_name) FROM consumer_commits)) AS group_name FROM topic_records)
LEFT JOIN committed_positions USING (group_name, topic_partition)
GROUP BY ALL
