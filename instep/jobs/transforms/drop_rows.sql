-- The machines that none of the six filters drops.
SELECT seq, arn, region, state_name, cpu_count, is_spot, launch_time, tags
FROM instance_extracts
WHERE arn IS NOT NULL AND region IS NOT NULL
  AND state_name IS DISTINCT FROM 'terminated' AND note IS DISTINCT FROM 'terminated'
  AND cpu_count IS DISTINCT FROM 96 AND is_spot IS NOT TRUE
  AND launch_time IS DISTINCT FROM TIMESTAMPTZ '2016-05-08 09:30:00+00'
  AND regexp_full_match(tags, '\s*\{\s*"env"\s*:\s*"prod"\s*\}\s*') IS NOT TRUE
