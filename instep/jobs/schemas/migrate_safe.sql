-- Each machine from its last load, with the first load's note and the second's CPU count.
WITH winners AS (
    SELECT *, received_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AS is_second
    FROM instance_extracts WHERE arn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY arn, is_second ORDER BY seq DESC) = 1
)
SELECT arn, seq, region, state_name,
       max(note) FILTER (NOT is_second) OVER (PARTITION BY arn) AS note,
       if(is_second, cpu_count, NULL) AS cpu_count
FROM winners
QUALIFY row_number() OVER (PARTITION BY arn ORDER BY is_second DESC) = 1
