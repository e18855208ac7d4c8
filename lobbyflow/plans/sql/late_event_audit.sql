-- uses: event_windows
SELECT record_id, topic_partition, newest_ms - 2000 AS watermark_ms, newest_ms - 2000 - event_time_ms AS behind_ms,
       count(*)::INT AS windows_missed
FROM event_windows
WHERE window_end <= newest_ms - 2000
GROUP BY ALL
