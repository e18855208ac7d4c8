-- uses: player_events
-- The totals and the line after each event, once in arrival order and once in event-time order.
SELECT *,
       'Number of registered players: ' || registrations || '; Online players: ' || online
       || '; Rate of online users: ' || if(online < 0, '-', '')
       || CASE WHEN registrations > 0 THEN (abs(online) / registrations * 100)::VARCHAR::DECIMAL(38, 20)::DECIMAL(38, 2)::VARCHAR
               WHEN online = 0 THEN 'NaN'
               ELSE 'Infinity' END AS message
FROM (
    SELECT ordered_by, record_id, event_time_ms, arrived_ms,
           (sum(registration_step) OVER so_far)::BIGINT AS registrations,
           (sum(online_step) OVER so_far)::BIGINT AS online
    FROM (SELECT *, unnest(['arrival', 'event time']) AS ordered_by FROM player_events)
    WINDOW so_far AS (PARTITION BY ordered_by ORDER BY if(ordered_by = 'arrival', 0, event_time_ms), record_id)
)
