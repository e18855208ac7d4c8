-- uses: frame_headers
SELECT make_timestamp(epoch_us(appended_at))::DATE AS appended_day, subject, count(*) AS frames,
       min(version_no) AS oldest_version, count(*) FILTER (version_no = newest) / count(*) AS newest_share
FROM frame_headers
JOIN (SELECT *, max(version_no) OVER (PARTITION BY subject) AS newest FROM record_schemas) USING (schema_id)
GROUP BY ALL
