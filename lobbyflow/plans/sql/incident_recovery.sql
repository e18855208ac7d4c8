-- uses: mass_disconnect_incidents
WITH absences AS (
    SELECT logouts.event_time_ms, logins.event_time_ms - logouts.event_time_ms AS away_ms
    FROM (SELECT * FROM player_events WHERE event_type = 'OFFLINE') AS logouts
    ASOF LEFT JOIN (SELECT * FROM player_events WHERE event_type = 'ONLINE') AS logins
        ON logouts.player_id = logins.player_id AND logouts.event_time_ms < logins.event_time_ms
)
SELECT start_ms, count(*) AS disconnects,
       count(*) FILTER (away_ms <= 60000) AS back_in_1_min,
       count(*) FILTER (away_ms <= 300000) AS back_in_5_min,
       count(*) FILTER (away_ms <= 1800000) AS back_in_30_min
FROM mass_disconnect_incidents JOIN absences ON event_time_ms >= start_ms AND event_time_ms < end_ms
GROUP BY start_ms
