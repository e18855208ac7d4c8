-- uses: player_events
WITH marks AS (
    SELECT DISTINCT topic_partition, tick_start,
           max(event_time_ms) OVER (PARTITION BY topic_partition ORDER BY tick_start) - 2000 AS mark
    FROM (SELECT *, floor(arrived_ms / 2000)::BIGINT * 2000 AS tick_start FROM player_events)
)
SELECT tick_start, count(*) AS active_partitions,
       first(topic_partition ORDER BY mark, topic_partition) AS slowest_partition,
       min(mark) AS slowest_mark_ms,
       max(min(mark)) OVER (ORDER BY tick_start) AS watermark_ms
FROM marks
GROUP BY tick_start
