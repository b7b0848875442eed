-- The machine table after each start, worked out from everything that the start has seen.
WITH starts(stage, now) AS (
    VALUES ('stopped', TIMESTAMPTZ '2024-02-28 03:00:00+00'),
           ('retried', TIMESTAMPTZ '2024-02-28 06:00:00+00'),
           ('final', TIMESTAMPTZ 'infinity')
),
winners AS (
    FROM starts JOIN instance_extracts ON sync_time < now
    WHERE arn IS NOT NULL AND source_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stage, arn ORDER BY sync_time DESC, seq DESC) = 1
)
SELECT stage, arn, seq, source_name, sync_time, state_name
FROM winners w
WHERE NOT EXISTS (
    FROM sync_runs r
    WHERE completed AND r.source_name = w.source_name
      AND r.sync_time > w.sync_time AND r.sync_time < w.now
)
