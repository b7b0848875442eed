-- The machines as they went in, with bytes as base64 text.
SELECT seq, source_name, sync_time, account_id, arn, cpu_count, hourly_cost, is_spot, owner_email,
       to_base64(user_data) AS user_data, note, tags
FROM instance_extracts
