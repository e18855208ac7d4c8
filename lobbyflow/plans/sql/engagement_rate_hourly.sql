-- uses: engagement_rate_backfill
SELECT *, online / nullif(registrations, 0) * 100 AS rate
FROM (
    SELECT floor(event_time_ms / 3600000)::BIGINT * 3600000 AS hour_start,
           count(*) AS events,
           last(registrations ORDER BY event_time_ms, record_id) AS registrations,
           last(online ORDER BY event_time_ms, record_id) AS online,
           min(online) AS min_online,
           max(online) AS max_online
    FROM engagement_rate_backfill
    GROUP BY hour_start
)
