-- Rows, errors and duration of each table of each completed run, with the run's totals.
WITH sent AS (SELECT DISTINCT seq, run_id, table_name, kind FROM sync_messages),
listed AS (
    SELECT run_id, unnest(table_names) AS table_name FROM sync_runs
    UNION
    SELECT run_id, table_name FROM sent WHERE kind = 'insert'
)
SELECT r.run_id, l.table_name, sync_id, source_name, sync_time,
       (SELECT count(*) FROM sent s
        WHERE s.run_id = r.run_id AND s.table_name = l.table_name AND kind = 'insert') AS resources,
       (SELECT count(*) FROM sent s
        WHERE s.run_id = r.run_id AND s.table_name = l.table_name AND kind = 'error') AS errors,
       (SELECT coalesce(max(metric_value), 0) FROM sync_metrics m
        WHERE m.run_id = r.run_id AND m.table_name = l.table_name
          AND metric_name = 'duration') AS duration_ms,
       (SELECT count(*) FROM sent s WHERE s.run_id = r.run_id AND kind = 'insert') AS run_resources,
       (SELECT count(*) FROM sent s WHERE s.run_id = r.run_id AND kind = 'error') AS run_errors
FROM sync_runs r JOIN listed l ON l.run_id = r.run_id
WHERE completed AND l.table_name IS NOT NULL
