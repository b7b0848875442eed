-- Each message on the volumes' topic, decoded without coercion.
WITH topic AS (
    SELECT DISTINCT seq, TRY_CAST(payload AS JSON) AS doc
    FROM sync_messages WHERE kind = 'insert' AND table_name = 'cloud_volumes'
)
SELECT seq, coalesce(json_type(doc) = 'OBJECT', false) AS readable,
       if(json_type(doc, 'account_id') = 'VARCHAR', doc ->> 'account_id', NULL) AS account_id,
       if(json_type(doc, 'region') = 'VARCHAR', doc ->> 'region', NULL) AS region,
       if(json_type(doc, 'arn') = 'VARCHAR', doc ->> 'arn', NULL) AS arn,
       if(json_type(doc, 'volume_id') = 'VARCHAR', doc ->> 'volume_id', NULL) AS volume_id,
       if(json_type(doc, 'size_gb') LIKE '%BIGINT', doc ->> 'size_gb', NULL)::BIGINT AS size_gb,
       if(json_type(doc, 'encrypted') = 'BOOLEAN', doc ->> 'encrypted', NULL)::BOOLEAN AS encrypted,
       TRY_CAST(regexp_extract(doc ->> 'create_time', '^[\d-]{10}T[\d:.]{8,}(Z|[+-][\d:]{5})$')
                AS TIMESTAMPTZ) AS create_time
FROM topic
