-- The machines' rows by day, and whether that day ended at least 72 hours ago.
SELECT 'instances-' || coalesce(strftime(sync_time AT TIME ZONE 'UTC', '%Y-%m-%d'), 'none')
           AS partition_name,
       coalesce(sync_time < TIMESTAMPTZ '2024-03-01 00:00:00+00', true) AS expired,
       count(*) AS row_count
FROM instance_extracts
GROUP BY ALL
