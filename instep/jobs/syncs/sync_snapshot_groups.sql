-- Each machine's last row of each day.
SELECT strftime(sync_time AT TIME ZONE 'UTC', 'daily-%Y-%m-%d') AS sync_group_id,
       arn, seq, source_name, sync_time, instance_type, state_name
FROM instance_extracts
WHERE arn IS NOT NULL AND sync_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sync_group_id, arn ORDER BY sync_time DESC, seq DESC) = 1
