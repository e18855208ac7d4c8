SELECT group_name, topic_partition, next_offset AS committed_offset
FROM consumer_commits
QUALIFY row_number() OVER (PARTITION BY group_name, topic_partition ORDER BY commit_id DESC) = 1
