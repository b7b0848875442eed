-- The last row of each machine, with its owner masked.
SELECT arn, seq, source_name, sync_time, account_id, state_name,
       'Redacted | ' || sha256(owner_email) AS owner_email, tags
FROM instance_extracts
WHERE arn IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY arn ORDER BY seq DESC) = 1
