-- uses: classified_records
SELECT topic_partition,
       min(stop) AS first_fatal_offset,
       count(*) FILTER (fatal) AS fatal_rows,
       count(*) FILTER (reason IS NULL AND (stop IS NULL OR log_offset < stop)) AS events_before,
       count(*) FILTER (reason IS NULL AND log_offset >= stop) AS events_blocked
FROM (SELECT *, min(log_offset) FILTER (fatal) OVER (PARTITION BY topic_partition) AS stop FROM classified_records)
GROUP BY topic_partition
