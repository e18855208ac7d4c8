-- uses: registered_players, active_days, arrival_span
SELECT cohort_day, day_offset, count(*) AS cohort_size, count(event_day) AS retained, count(event_day) / count(*) AS share
FROM (SELECT *, unnest([1, 3, 7, 14, 28]) AS day_offset FROM registered_players) AS cohort
LEFT JOIN active_days ON active_days.player_id = cohort.player_id AND event_day = cohort_day + day_offset
WHERE cohort_day + day_offset <= (SELECT last_day FROM arrival_span)
GROUP BY cohort_day, day_offset
