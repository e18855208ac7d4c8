SELECT commit_id, group_name, topic_partition, committed_at,
       lag(next_offset) OVER (PARTITION BY group_name, topic_partition ORDER BY commit_id) AS from_offset,
       next_offset AS to_offset
FROM consumer_commits
QUALIFY from_offset IS NOT NULL AND (to_offset IS NULL OR to_offset < from_offset)
