-- Each source's last unterminated row of each machine, masked, unless a later run left it out.
WITH winners AS (
    FROM instance_extracts
    WHERE arn IS NOT NULL AND source_name IS NOT NULL AND sync_time IS NOT NULL
      AND state_name IS DISTINCT FROM 'terminated'
    QUALIFY row_number() OVER (PARTITION BY arn, source_name ORDER BY sync_time DESC, seq DESC) = 1
)
SELECT arn, source_name, seq, sync_time, account_id, instance_type AS machine_type, state_name,
       'Redacted | ' || sha256(owner_email) AS owner_email, 'inventory' AS origin
FROM winners w
WHERE NOT EXISTS (
    FROM sync_runs r WHERE completed AND r.source_name = w.source_name AND r.sync_time > w.sync_time
)
