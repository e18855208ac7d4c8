-- uses: engagement_lines
SELECT record_id, registrations, online, message FROM engagement_lines WHERE ordered_by = 'arrival'
