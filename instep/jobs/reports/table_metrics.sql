-- Each client's latest figures per run and table, and the table's longest reported duration.
WITH latest AS (
    SELECT run_id, table_name, coalesce(client_id, '') AS client,
           arg_max(metric_value, seq) FILTER (metric_name = 'resources') AS resources,
           arg_max(metric_value, seq) FILTER (metric_name = 'errors') AS errors,
           arg_max(metric_value, seq) FILTER (metric_name = 'panics') AS panics,
           arg_max(metric_value, seq) FILTER (metric_name = 'duration') AS duration,
           arg_max(metric_value, seq) FILTER (metric_name = 'start_time') AS started,
           arg_max(metric_value, seq) FILTER (metric_name = 'end_time') AS ended,
           max(metric_value) FILTER (metric_name = 'duration') AS longest
    FROM sync_metrics WHERE metric_value IS NOT NULL
    GROUP BY ALL
)
SELECT run_id, table_name, client AS client_id, coalesce(resources, 0) AS resources,
       coalesce(errors, 0) AS errors, coalesce(panics, 0) AS panics, ended IS NOT NULL AS finished,
       coalesce(duration, (ended::HUGEINT - started) // 1000000)::BIGINT AS duration_ms,
       max(longest) OVER (PARTITION BY run_id, table_name) AS table_duration_ms
FROM latest
