-- One row for each answer of each response's latest version.
WITH newest AS (
    SELECT *, json_extract(TRY_CAST(answers AS JSON), '$[*]') AS items FROM form_responses
    QUALIFY row_number() OVER (PARTITION BY form_id, response_id ORDER BY visible_at DESC) = 1
),
typed AS (
    SELECT *, if(json_type(item, 'type') = 'VARCHAR', item ->> 'type', NULL) AS answer_type,
           json_extract(item, answer_type) AS given
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM newest)
)
SELECT form_id, response_id, (place - 1)::INTEGER AS answer_no, submitted_at,
       if(json_type(item, '$.field.id') = 'VARCHAR', item ->> '$.field.id', NULL) AS field_id,
       answer_type,
       CASE WHEN json_type(given) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN') THEN given ->> '$'
            WHEN json_type(given, 'label') = 'VARCHAR' THEN given ->> 'label' END AS answer_text
FROM typed
