-- uses: classified_records
SELECT record_id, proper_name AS record_name, event_time_ms, trim(bare_id, '{}')::UUID::VARCHAR AS player_id,
       CASE WHEN proper_name = record_name THEN 'id' WHEN reason = 'bad_player_id' THEN 'both' ELSE 'name' END AS repaired
FROM (
    SELECT *, string_split(trim(record_name, e' \t\r\n'), '.')[-1] AS bare_name, trim(player_id, e' \t\r\n') AS bare_id,
           '([0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32})' AS id_form
    FROM classified_records
    WHERE reason IS NOT NULL AND event_time_ms IS NOT NULL
)
JOIN (VALUES ('PlayerRegistered'), ('PlayerOnline'), ('PlayerOffline')) AS names (proper_name)
    ON lower(bare_name) = lower(proper_name) AND strlen(bare_name) = strlen(proper_name)
WHERE regexp_full_match(bare_id, id_form || '|\{' || id_form || '\}')
