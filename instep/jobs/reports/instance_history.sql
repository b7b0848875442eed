-- The unbroken stretches of sightings in which a machine kept its type and state.
WITH seen AS (
    FROM instance_extracts WHERE arn IS NOT NULL AND sync_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY arn, sync_time ORDER BY seq DESC) = 1
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY arn ORDER BY sync_time)
              - row_number() OVER (PARTITION BY arn, instance_type, state_name ORDER BY sync_time)
                  AS stretch
    FROM seen
)
SELECT arn, min(sync_time) AS first_seen, max(sync_time) AS last_seen,
       lead(first_seen) OVER (PARTITION BY arn ORDER BY first_seen) AS replaced_at,
       instance_type, state_name, count(*) AS sightings
FROM numbered
GROUP BY arn, instance_type, state_name, stretch
