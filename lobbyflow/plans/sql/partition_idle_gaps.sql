-- uses: player_events
SELECT topic_partition, arrival_day, count(*) AS events,
       count(*) FILTER (gap > 2000) AS idle_gaps,
       coalesce(sum(gap - 2000) FILTER (gap > 2000), 0)::BIGINT AS idle_ms,
       coalesce(max(gap) FILTER (gap > 2000), 0) AS longest_gap_ms
FROM (SELECT *, arrived_ms - lag(arrived_ms) OVER (PARTITION BY topic_partition ORDER BY arrived_ms) AS gap FROM player_events)
GROUP BY ALL
