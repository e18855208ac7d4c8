-- uses: player_events
SELECT topic_partition, arrival_day, count(*) AS events,
       count(*) FILTER (copy_no = 1) AS first_deliveries,
       count(*) FILTER (copy_no > 1 AND read_no = 1) AS retries,
       count(*) FILTER (read_no > 1) AS rereads
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY record_name, event_time_ms, player_id ORDER BY record_id) AS copy_no,
           row_number() OVER (
               PARTITION BY record_name, event_time_ms, player_id, topic_partition, log_offset ORDER BY record_id
           ) AS read_no
    FROM player_events
)
GROUP BY ALL
