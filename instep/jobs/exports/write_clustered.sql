-- The partitions that the rules give each table, and the table's default sort key.
SELECT table_name,
       CASE WHEN table_name GLOB 'cloud_volume*'
           THEN strftime(sync_time AT TIME ZONE 'UTC', '%Y%m%d')
            WHEN table_name GLOB 'dns_*' OR is_incremental THEN 'all'
            ELSE strftime(sync_time AT TIME ZONE 'UTC', '%Y%m') END AS partition_key,
       array_to_string([c.name FOR c IN column_specs
                        IF c.data_type <> 'json' AND (c.not_null OR c.pk_position IS NOT NULL)]
                       || ['row_id'], ',') AS sort_columns,
       count(*) AS row_count, min(seq) AS min_seq, max(seq) AS max_seq
FROM sync_messages JOIN sync_runs USING (run_id) JOIN table_specs USING (table_name)
WHERE kind = 'insert' AND json_type(TRY_CAST(payload AS JSON)) = 'OBJECT'
GROUP BY ALL
