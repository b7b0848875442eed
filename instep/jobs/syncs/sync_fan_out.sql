-- What an appending, an upserting and a stale-deleting destination hold after all runs.
WITH identified AS (
    SELECT seq, arn, source_name, sync_time, state_name, owner_email FROM instance_extracts
    WHERE arn IS NOT NULL AND source_name IS NOT NULL AND sync_time IS NOT NULL
),
winners AS (
    FROM identified
    QUALIFY row_number() OVER (PARTITION BY arn ORDER BY sync_time DESC, seq DESC) = 1
)
SELECT 'archive' AS destination, * REPLACE (NULL::VARCHAR AS owner_email) FROM identified
UNION ALL
SELECT 'latest', * FROM winners
UNION ALL
SELECT 'live', * REPLACE ('Redacted | ' || sha256(owner_email) AS owner_email)
FROM winners w
WHERE NOT EXISTS (
    FROM sync_runs r WHERE completed AND r.source_name = w.source_name AND r.sync_time > w.sync_time
)
