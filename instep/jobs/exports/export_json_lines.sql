-- The machines as they went in.
SELECT seq, sync_time, arn, net_bytes, is_spot, user_data, note, security_groups, placement, details
FROM instance_extracts
