-- uses: player_events, committed_positions
SELECT record_id, topic_partition, log_offset,
       (sum(registration_step) OVER (ORDER BY record_id))::BIGINT AS registrations,
       (sum(online_step) OVER (ORDER BY record_id))::BIGINT AS online
FROM player_events
LEFT JOIN (SELECT * FROM committed_positions WHERE group_name = 'engagement') USING (topic_partition)
WHERE committed_offset IS NULL OR log_offset >= committed_offset
