SELECT *, coalesce(reason IN ('tombstone', 'null_time', 'bad_player_id'), false) AS fatal
FROM (
    SELECT *,
           CASE WHEN record_name IS NULL THEN 'tombstone'
                WHEN event_time_ms IS NULL THEN 'null_time'
                WHEN NOT regexp_full_match(player_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
                    THEN 'bad_player_id'
                WHEN player_id IS NULL THEN 'null_player'
                WHEN record_name NOT IN ('PlayerRegistered', 'PlayerOnline', 'PlayerOffline') THEN 'unknown_type'
           END AS reason
    FROM topic_records
)
