-- uses: player_events
SELECT record_id, balance + ignored AS online, ignored
FROM (
    SELECT *, greatest(max(-balance) OVER (ORDER BY record_id), 0) AS ignored
    FROM (SELECT record_id, (sum(online_step) OVER (ORDER BY record_id))::BIGINT AS balance FROM player_events)
)
