-- The forms of two recordings, without those that a list read to its end no longer has.
WITH RECURSIVE good AS (
    SELECT DISTINCT run_no, scope_id, page_token, TRY_CAST(body AS JSON) AS doc,
           if(json_type(doc, 'page_count') LIKE '%BIGINT',
              TRY_CAST(doc ->> 'page_count' AS BIGINT), NULL) AS page_count
    FROM (SELECT 1 AS run_no, * FROM api_pages UNION ALL SELECT 2, * FROM api_pages_later)
    WHERE endpoint = 'forms' AND http_status = 200 AND json_type(doc) = 'OBJECT'
),
walk AS (
    SELECT run_no, scope_id, doc, page_count, 1 AS page_no FROM good WHERE page_token = '1'
    UNION ALL
    SELECT run_no, scope_id, g.doc, g.page_count, page_no + 1
    FROM walk w JOIN good g USING (run_no, scope_id)
    WHERE page_token = (page_no + 1)::VARCHAR AND w.page_count > page_no
),
elements AS (
    SELECT run_no, scope_id, page_no, unnest(items) AS r, generate_subscripts(items, 1) AS place
    FROM (SELECT *, json_extract(doc, '$.items[*]') AS items FROM walk)
),
winners AS (
    SELECT scope_id AS account_id, r ->> 'id' AS form_id,
           if(json_type(r, 'title') = 'VARCHAR', r ->> 'title', NULL) AS title,
           TRY_CAST(regexp_extract(r ->> 'created_at', '^[\d-]{10}T[\d:.]{8,}(Z|[+-][\d:]{5})$')
                    AS TIMESTAMPTZ) AS created_at,
           run_no
    FROM elements WHERE json_type(r, 'id') = 'VARCHAR'
    QUALIFY row_number() OVER (
        PARTITION BY account_id, form_id ORDER BY run_no DESC, page_no DESC, place DESC) = 1
)
FROM winners
WHERE run_no = 2 OR account_id NOT IN (
    SELECT scope_id FROM walk WHERE run_no = 2 AND coalesce(page_count, 0) <= page_no
)
