-- uses: player_events
WITH changes AS (
    SELECT *,
           (event_type = 'REGISTERED' AND sum(registration_step) OVER own = 1)::INT AS newly_registered,
           coalesce(lag(nullif(event_type, 'REGISTERED') IGNORE NULLS) OVER own, 'OFFLINE') AS status_before
    FROM player_events
    WINDOW own AS (PARTITION BY player_id ORDER BY event_time_ms, record_id)
), totals AS (
    SELECT record_id,
           (sum(newly_registered) OVER so_far)::BIGINT AS registered_players,
           (sum(if(event_type = status_before, 0, online_step)) OVER so_far)::BIGINT AS online_players,
           (sum(online_step) OVER so_far)::BIGINT AS online
    FROM changes
    WINDOW so_far AS (ORDER BY event_time_ms, record_id)
)
SELECT record_id, registered_players, online_players, online - online_players AS drift,
       online_players / nullif(registered_players, 0) * 100 AS rate
FROM totals
