-- uses: status_steps
SELECT *, live - settled AS live_error
FROM (
    SELECT minute_start,
           (sum(sum(arrived)) OVER so_far)::BIGINT AS live,
           (sum(sum(happened)) OVER so_far)::BIGINT AS settled
    FROM (
        SELECT floor(arrived_ms / 60000)::BIGINT * 60000 AS minute_start, online_step AS arrived, 0 AS happened
        FROM status_steps
        UNION ALL
        SELECT floor(event_time_ms / 60000)::BIGINT * 60000, 0, online_step FROM status_steps
    )
    GROUP BY minute_start
    WINDOW so_far AS (ORDER BY minute_start)
)
