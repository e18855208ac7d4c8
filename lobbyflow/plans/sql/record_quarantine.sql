-- uses: classified_records
SELECT record_id, topic_partition, log_offset, reason, fatal
FROM classified_records
WHERE reason IS NOT NULL
