-- The users that still exist, merged by resource name, with their addresses masked.
WITH winners AS (
    SELECT TRY_CAST(payload AS JSON) AS doc, doc ->> 'arn' AS arn, seq, source_name, sync_time
    FROM sync_messages JOIN sync_runs USING (run_id)
    WHERE kind = 'insert' AND table_name = 'cloud_users' AND row_id IS NOT NULL
      AND json_type(doc, 'arn') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY arn ORDER BY sync_time DESC, seq DESC) = 1
)
SELECT arn, seq, source_name, sync_time,
       if(json_type(doc, 'email') = 'VARCHAR', 'Redacted | ' || sha256(doc ->> 'email'), NULL)
           AS contact
FROM winners w
WHERE NOT EXISTS (
    FROM sync_runs r
    WHERE r.completed AND r.source_name = w.source_name AND r.sync_time > w.sync_time
      AND list_contains(r.table_names, 'cloud_users')
)
