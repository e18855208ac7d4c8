-- uses: player_events
SELECT topic_partition, arrival_day, count(*) AS events,
       count(*) FILTER (delay < 0) AS ahead,
       count(*) FILTER (delay > 2000) AS over_bound,
       list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_ms,
       list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_ms,
       max(delay) AS max_ms
FROM (SELECT *, arrived_ms - event_time_ms AS delay FROM player_events)
GROUP BY topic_partition, arrival_day
