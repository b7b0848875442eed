-- A string, a binary and a JSON column, each replaced by its hash.
SELECT seq, arn,
       'Redacted | ' || sha256(owner_email) AS owner_email,
       encode('Redacted | ' || sha256(user_data)) AS user_data,
       '{"redacted":"' || sha256(details) || '"}' AS details
FROM instance_extracts
