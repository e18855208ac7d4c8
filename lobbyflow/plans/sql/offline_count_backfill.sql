-- uses: offline_hits_sliding
SELECT window_start, window_start + 20000 AS window_end, count(*) AS n,
       'Window: [TimeWindow{start=' || window_start || ', end=' || (window_start + 20000)
       || '}]; Number of people without offline event: ' || count(*) AS message
FROM (SELECT (floor((window_end - 1) / 5000)::BIGINT - unnest([0, 1, 2, 3])) * 5000 AS window_start FROM offline_hits_sliding)
GROUP BY window_start
