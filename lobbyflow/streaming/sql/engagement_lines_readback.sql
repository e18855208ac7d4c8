-- uses: engagement_lines
SELECT strftime(make_timestamp(arrived_ms * 1000), '%Y-%m-%d--%H') AS folder, count(*) AS lines,
       max(registrations) AS max_registrations, min(online) AS min_online, max(online) AS max_online,
       count(*) FILTER (registrations = 0) AS non_numeric
FROM engagement_lines
WHERE ordered_by = 'arrival'
GROUP BY folder
