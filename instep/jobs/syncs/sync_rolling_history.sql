-- The daily partitions that are left after each of two loads.
WITH loads(load_no, now) AS (
    VALUES (1, TIMESTAMP '2024-03-02 00:00:00'), (2, TIMESTAMP '2024-03-04 12:00:00')
)
SELECT load_no, table_name, (sync_time AT TIME ZONE 'UTC')::DATE AS partition_day,
       count(*) AS row_count, min(seq) AS min_seq, max(seq) AS max_seq
FROM sync_messages JOIN sync_runs USING (run_id)
JOIN loads ON load_no = 2 OR (received_at AT TIME ZONE 'UTC') < now
WHERE kind = 'insert' AND partition_day + INTERVAL 1 DAY + INTERVAL 72 HOUR > now
GROUP BY ALL
