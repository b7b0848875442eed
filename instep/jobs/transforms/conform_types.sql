-- Five columns in the forms that a sink with only plain types can hold.
SELECT seq,
       (net_bytes::HUGEINT + if(net_bytes < 0, 18446744073709551616, 0))::DECIMAL(20, 0)
           AS net_bytes,
       if(placement IS NULL, NULL, to_json(placement)::VARCHAR) AS placement,
       to_base64(user_data) AS user_data,
       unhex(replace(nullif(regexp_extract(
           boot_id, '(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$'), ''), '-', '')) AS boot_id,
       [name FOR name IN security_groups IF name IS NOT NULL] AS security_groups
FROM instance_extracts
