-- Every insert of three tables and their descendants, device tables excepted.
WITH RECURSIVE chosen AS (
    SELECT table_name FROM table_specs
    WHERE table_name IN ('cloud_volumes', 'cloud_users', 'cloud_audit_events')
    UNION
    SELECT s.table_name FROM table_specs s JOIN chosen c ON s.parent_table = c.table_name
    WHERE NOT ends_with(s.table_name, '_devices')
)
SELECT sync_time, source_name, table_name, seq, row_id, parent_id
FROM sync_messages JOIN sync_runs USING (run_id) JOIN chosen USING (table_name)
WHERE kind = 'insert'
