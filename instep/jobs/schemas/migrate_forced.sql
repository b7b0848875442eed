-- The rebuilt table holds only the second load; the widened one holds both.
WITH winners AS (
    SELECT *, received_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AS is_second
    FROM instance_extracts WHERE arn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY arn, is_second ORDER BY seq DESC) = 1
)
SELECT 'rekeyed' AS table_name, arn, seq, account_id, state_name, cpu_count
FROM winners WHERE is_second
UNION ALL
SELECT 'widened', arn, seq, account_id, state_name, if(is_second, cpu_count, NULL)
FROM winners
QUALIFY row_number() OVER (PARTITION BY arn ORDER BY is_second DESC) = 1
