-- Every delivered insert, with the folder of its table and day.
SELECT table_name || strftime(received_at AT TIME ZONE 'UTC', '/%Y-%m-%d') AS folder,
       seq, run_id, row_id
FROM sync_messages
WHERE kind = 'insert'
