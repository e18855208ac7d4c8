-- uses: offline_hits_sliding
WITH counts AS (
    SELECT window_start, window_end, floor(window_start / 3600000)::BIGINT AS hour_no, count(*) AS n
    FROM offline_hits_sliding
    GROUP BY ALL
), alarming AS (
    SELECT *, lag(window_end) OVER (ORDER BY window_start) AS previous_end
    FROM counts LEFT JOIN (SELECT hour_no + 1 AS hour_no, sum(n) AS usual FROM counts GROUP BY 1) USING (hour_no)
    WHERE n >= 3 AND n * 720 >= 20 * coalesce(usual, 0)
), incidents AS (
    SELECT min(window_start) AS start_ms, max(window_end) AS end_ms, max(n) AS peak_n
    FROM (SELECT *, count(*) FILTER (window_start > previous_end) OVER (ORDER BY window_start) AS run FROM alarming)
    GROUP BY run
)
SELECT start_ms, end_ms, peak_n, count(DISTINCT player_id) AS players, count(DISTINCT topic_partition) AS partitions
FROM incidents JOIN player_events ON event_time_ms >= start_ms AND event_time_ms < end_ms
WHERE event_type = 'OFFLINE'
GROUP BY ALL
