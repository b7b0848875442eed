-- The machines' rows by the day of their sync.
SELECT 'instances-' || coalesce(strftime(sync_time AT TIME ZONE 'UTC', '%Y-%m-%d'), 'none')
           AS partition_name,
       count(*) AS row_count, count(DISTINCT arn) AS instances,
       min(seq) AS min_seq, max(seq) AS max_seq
FROM instance_extracts
GROUP BY ALL
