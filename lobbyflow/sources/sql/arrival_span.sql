SELECT make_timestamp(epoch_us(min(arrived_at)))::DATE AS first_day,
       make_timestamp(epoch_us(max(arrived_at)))::DATE AS last_day,
       floor(epoch_us(max(arrived_at)) / 1000)::BIGINT AS last_ms
FROM topic_records
