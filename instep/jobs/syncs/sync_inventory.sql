-- The inventory rows that survive merging by row id and deleting stale rows.
WITH RECURSIVE exempt AS (
    SELECT table_name FROM table_specs WHERE is_incremental
    UNION
    SELECT s.table_name FROM table_specs s JOIN exempt e ON s.parent_table = e.table_name
),
winners AS (
    SELECT m.*, r.source_name, r.sync_time, TRY_CAST(payload AS JSON) AS doc
    FROM sync_messages m JOIN sync_runs r USING (run_id) JOIN table_specs USING (table_name)
    WHERE kind = 'insert' AND row_id IS NOT NULL AND json_type(doc) = 'OBJECT'
      AND starts_with(table_name, 'cloud_') AND NOT ends_with(table_name, '_grants')
    QUALIFY row_number() OVER (
        PARTITION BY table_name, row_id ORDER BY sync_time DESC, seq DESC) = 1
)
SELECT table_name, row_id, parent_id, seq, source_name, sync_time,
       if(json_type(doc, 'account_id') = 'VARCHAR', doc ->> 'account_id', NULL) AS account_id
FROM winners w
WHERE table_name IN (FROM exempt) OR NOT EXISTS (
    FROM sync_runs r
    WHERE r.completed AND r.source_name = w.source_name AND r.sync_time > w.sync_time
      AND list_contains(r.table_names, w.table_name)
)
