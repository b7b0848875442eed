-- The ten machines whose latest rows have the earliest launch times.
WITH newest AS (
    FROM instance_extracts WHERE arn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY arn ORDER BY seq DESC) = 1
)
SELECT row_number() OVER (ORDER BY launch_time NULLS LAST, arn)::INTEGER AS place,
       arn, account_id, instance_id, region, launch_time
FROM newest
QUALIFY place <= 10
