-- The sums of the clients' latest reports, per run and table.
WITH latest AS (
    SELECT run_id, table_name, coalesce(client_id, '') AS client, metric_name,
           arg_max(metric_value, seq) AS amount
    FROM sync_metrics WHERE metric_value IS NOT NULL
    GROUP BY ALL
)
SELECT run_id, table_name, count(DISTINCT client) AS clients,
       count(*) FILTER (metric_name = 'end_time') AS finished_clients,
       coalesce(sum(amount) FILTER (metric_name = 'resources'), 0)::BIGINT AS resources,
       coalesce(sum(amount) FILTER (metric_name = 'errors'), 0)::BIGINT AS errors
FROM latest
GROUP BY ALL
