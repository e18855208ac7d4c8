-- uses: engagement_lines
SELECT row_number() OVER (ORDER BY record_id) AS line_no, message FROM engagement_lines WHERE ordered_by = 'arrival'
