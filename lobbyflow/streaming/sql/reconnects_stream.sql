-- uses: player_events
WITH logins AS (
    SELECT player_id, event_time_ms AS login_ms, min(record_id) AS login_id
    FROM player_events
    WHERE event_type = 'ONLINE'
    GROUP BY ALL
)
SELECT record_id, logouts.player_id,
       if(login_ms - event_time_ms <= 20000, login_id, NULL) AS online_record_id,
       if(login_ms - event_time_ms <= 20000, login_ms - event_time_ms, NULL) AS away_ms
FROM (SELECT * FROM player_events WHERE event_type = 'OFFLINE') AS logouts
ASOF LEFT JOIN logins ON logouts.player_id = logins.player_id AND event_time_ms < login_ms
