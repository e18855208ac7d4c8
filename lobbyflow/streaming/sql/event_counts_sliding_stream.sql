-- uses: event_windows
SELECT window_start, window_end,
       count(*) FILTER (event_type = 'REGISTERED') AS registrations,
       count(*) FILTER (event_type = 'ONLINE') AS logins,
       count(*) FILTER (event_type = 'OFFLINE') AS logouts
FROM event_windows
GROUP BY ALL
