-- uses: player_events
SELECT event_day,
       count(*) FILTER (event_type = 'REGISTERED') AS registrations,
       count(*) FILTER (event_type = 'ONLINE') AS logins,
       count(*) FILTER (event_type = 'OFFLINE') AS logouts,
       count(*) FILTER (arrival_day > event_day) AS late_events,
       max(arrival_day) AS last_arrival_day,
       (sum(sum(online_step)) OVER (ORDER BY event_day))::BIGINT AS closing_online
FROM player_events
GROUP BY event_day
