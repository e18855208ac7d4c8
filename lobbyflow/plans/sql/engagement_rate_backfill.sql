-- uses: engagement_lines
SELECT record_id, event_time_ms, registrations, online, message
FROM engagement_lines
WHERE ordered_by = 'event time'
