-- The rows whose 72 hours have not run out.
SELECT seq, arn, sync_time, sync_time + INTERVAL 72 HOURS AS expires_at
FROM instance_extracts
WHERE expires_at > TIMESTAMPTZ '2024-03-04 00:00:00+00'
