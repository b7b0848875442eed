-- The forms on each account's numbered pages, with figures of their latest responses.
WITH RECURSIVE good AS (
    SELECT DISTINCT scope_id, page_token, TRY_CAST(body AS JSON) AS doc
    FROM api_pages WHERE endpoint = 'forms' AND http_status = 200 AND json_type(doc) = 'OBJECT'
),
walk AS (
    SELECT scope_id, doc, 1 AS page_no FROM good WHERE page_token = '1'
    UNION ALL
    SELECT scope_id, g.doc, page_no + 1
    FROM walk w JOIN good g USING (scope_id)
    WHERE page_token = (page_no + 1)::VARCHAR AND json_type(w.doc, 'page_count') LIKE '%BIGINT'
      AND TRY_CAST(w.doc ->> 'page_count' AS BIGINT) > page_no
),
elements AS (
    SELECT scope_id, page_no, unnest(items) AS r, generate_subscripts(items, 1) AS place
    FROM (SELECT *, json_extract(doc, '$.items[*]') AS items FROM walk)
),
forms AS (
    SELECT scope_id AS account_id, r ->> 'id' AS form_id,
           if(json_type(r, 'title') = 'VARCHAR', r ->> 'title', NULL) AS title,
           TRY_CAST(regexp_extract(r ->> 'created_at', '^[\d-]{10}T[\d:.]{8,}(Z|[+-][\d:]{5})$')
                    AS TIMESTAMPTZ) AS created_at
    FROM elements WHERE json_type(r, 'id') = 'VARCHAR'
    QUALIFY row_number() OVER (
        PARTITION BY account_id, form_id ORDER BY page_no DESC, place DESC) = 1
),
newest AS (
    SELECT form_id, response_id, submitted_at FROM form_responses
    QUALIFY row_number() OVER (PARTITION BY form_id, response_id ORDER BY visible_at DESC) = 1
)
SELECT account_id, form_id, title, created_at,
       count(response_id) AS responses, max(submitted_at) AS last_submitted_at
FROM forms LEFT JOIN newest USING (form_id)
GROUP BY ALL
