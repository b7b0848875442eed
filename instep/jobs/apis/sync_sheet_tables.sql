-- Each field's table, column and type, and how many readable records fill it.
WITH named AS (
    SELECT *, coalesce(result_type, field_type) AS kind,
           [trim(lower(regexp_replace(regexp_replace(regexp_replace(label,
                '(\p{Ll}|\p{Nd})(\p{Lu})', '\1 \2', 'g'),
                '(\p{Lu})(\p{Lu}\p{Ll})', '\1 \2', 'g'),
                '[^\p{L}\p{Nd}]+', '_', 'g')), '_')
            FOR label IN [base_name, sheet_name, field_name]] AS snake
    FROM sheet_fields
),
readable AS (
    SELECT DISTINCT record_id, sheet_id, TRY_CAST(cells AS JSON) AS doc
    FROM sheet_records WHERE json_type(doc) = 'OBJECT'
)
SELECT field_id, concat_ws('__', lower(base_id), snake[1], snake[2]) AS table_name,
       snake[3] AS column_name,
       CASE WHEN kind = 'checkbox' THEN 'bool'
            WHEN kind = 'autoNumber' THEN 'uint64'
            WHEN kind = 'number' AND decimals = 0 THEN 'int64'
            WHEN kind IN ('number', 'percent', 'duration') THEN 'float64'
            WHEN kind IN ('date', 'dateTime') THEN 'timestamp'
            WHEN kind IN ('barcode', 'count', 'currency', 'externalSyncSource',
                          'multipleAttachments', 'multipleLookupValues', 'multipleRecordLinks',
                          'multipleSelects', 'rating', 'rollup', 'singleCollaborator') THEN 'json'
            ELSE 'utf8' END AS data_type,
       count(record_id) AS records,
       count(*) FILTER (json_type(doc, '$."' || field_name || '"') <> 'NULL') AS filled
FROM named LEFT JOIN readable USING (sheet_id)
GROUP BY ALL
