-- Each machine from its last load, and which of the two loads have it.
WITH winners AS (
    SELECT *, received_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AS is_second
    FROM instance_extracts WHERE arn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY arn, is_second ORDER BY seq DESC) = 1
)
SELECT arn,
       CASE WHEN NOT is_second THEN 'kept' WHEN count(*) OVER (PARTITION BY arn) = 2 THEN 'updated'
            ELSE 'inserted' END AS action,
       seq, source_name, sync_time, account_id, instance_type, state_name, owner_email, tags
FROM winners
QUALIFY row_number() OVER (PARTITION BY arn ORDER BY is_second DESC) = 1
