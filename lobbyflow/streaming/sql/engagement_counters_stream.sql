-- uses: player_events
SELECT (SELECT count(*) FROM topic_records) AS records_total,
       count(*) AS events_total,
       coalesce(sum(registration_step), 0)::BIGINT AS registrations_total,
       coalesce(sum(online_step), 0)::BIGINT AS online_total
FROM player_events
