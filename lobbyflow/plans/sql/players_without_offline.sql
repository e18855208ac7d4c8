-- uses: event_windows
SELECT *, players - with_offline AS without_offline
FROM (
    SELECT window_start, window_end,
           count(DISTINCT player_id) AS players,
           count(DISTINCT player_id) FILTER (event_type = 'OFFLINE') AS with_offline
    FROM event_windows
    GROUP BY ALL
)
