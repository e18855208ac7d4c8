-- uses: player_events, committed_positions
SELECT group_name, starts.topic_partition, start_offset, from_commit, count(read.record_id) AS records,
       coalesce(sum(registration_step), 0)::BIGINT AS registrations, coalesce(sum(online_step), 0)::BIGINT AS online,
       coalesce(max(read.log_offset) + 1, start_offset) AS committed_offset
FROM (
    SELECT group_name, topic_partition, coalesce(committed_offset, earliest) AS start_offset,
           committed_offset IS NOT NULL AS from_commit
    FROM (SELECT DISTINCT group_name FROM consumer_commits)
    CROSS JOIN (SELECT topic_partition, min(log_offset) AS earliest FROM topic_records GROUP BY ALL)
    LEFT JOIN committed_positions USING (group_name, topic_partition)
) AS starts
LEFT JOIN topic_records AS read ON read.topic_partition = starts.topic_partition AND read.log_offset >= start_offset
LEFT JOIN player_events ON player_events.record_id = read.record_id
GROUP BY group_name, starts.topic_partition, start_offset, from_commit
