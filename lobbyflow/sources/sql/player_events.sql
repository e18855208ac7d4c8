-- uses: classified_records
SELECT record_id, topic_partition, log_offset, record_name, event_time_ms,
       lower(player_id) AS player_id,
       upper(substr(record_name, 7)) AS event_type,
       make_timestamp(event_time_ms * 1000)::DATE AS event_day,
       floor(epoch_us(arrived_at) / 1000)::BIGINT AS arrived_ms,
       make_timestamp(epoch_us(arrived_at))::DATE AS arrival_day,
       (record_name = 'PlayerRegistered')::INT AS registration_step,
       (record_name = 'PlayerOnline')::INT - (record_name = 'PlayerOffline')::INT AS online_step
FROM classified_records
WHERE reason IS NULL
