-- How many current rows, tables and accounts carry each string tag.
WITH newest AS (
    SELECT *, TRY_CAST(payload AS JSON) AS doc FROM sync_messages
    WHERE kind = 'insert' AND row_id IS NOT NULL AND json_type(doc) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY seq DESC) = 1
)
SELECT tag.key AS tag_key, tag.value ->> '$' AS tag_value, count(*) AS resources,
       count(DISTINCT table_name) AS table_count, count(DISTINCT client_id) AS accounts
FROM newest, json_each(doc, '$.tags') AS tag
WHERE json_type(doc, 'tags') = 'OBJECT' AND tag.type = 'VARCHAR'
GROUP BY ALL
