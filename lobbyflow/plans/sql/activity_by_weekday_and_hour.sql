-- uses: player_events
SELECT coalesce(day_no, -1) AS weekday, coalesce(hour_no, -1) AS hour_of_day, coalesce(kind, 'ALL') AS event_type,
       count(*) AS events, count(DISTINCT player_id) AS players
FROM (
    SELECT isodow(event_day)::INT AS day_no, hour(make_timestamp(event_time_ms * 1000))::INT AS hour_no,
           event_type AS kind, player_id
    FROM player_events
)
GROUP BY CUBE (day_no, hour_no, kind)
HAVING count(*) > 0
