-- How far each token-paged list can be read, following it one page at a time.
WITH RECURSIVE recorded AS (
    SELECT DISTINCT endpoint, scope_id, page_token, http_status, TRY_CAST(body AS JSON) AS doc,
           endpoint IN ('workspaces', 'repositories') AS has_links
    FROM api_pages WHERE endpoint <> 'forms'
),
parsed AS (
    SELECT endpoint, scope_id, page_token, if(has_links, 'next', 'cursor') AS link,
           CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_body' END AS failure,
           if(json_type(doc, link) = 'VARCHAR', nullif(doc ->> link, ''), NULL) AS next_token,
           coalesce(json_array_length(doc, if(has_links, 'values', endpoint)), 0)::BIGINT AS size
    FROM recorded
),
walk AS (
    SELECT endpoint, scope_id, count(*) AS total, '' AS wanted, []::VARCHAR[] AS seen,
           0::BIGINT AS records
    FROM parsed GROUP BY endpoint, scope_id
    UNION ALL
    SELECT endpoint, scope_id, total, next_token, list_append(seen, wanted), records + size
    FROM walk JOIN parsed USING (endpoint, scope_id)
    WHERE page_token = wanted AND failure IS NULL AND NOT list_contains(seen, wanted)
)
SELECT w.endpoint, w.scope_id,
       CASE WHEN wanted IS NULL THEN 'complete' WHEN list_contains(seen, wanted) THEN 'loop'
            ELSE coalesce(failure, 'absent') END AS ending,
       len(seen) AS pages, records, total - len(seen) AS unread_pages
FROM walk w
LEFT JOIN parsed p ON p.endpoint = w.endpoint AND p.scope_id = w.scope_id AND page_token = wanted
QUALIFY row_number() OVER (PARTITION BY w.endpoint, w.scope_id ORDER BY len(seen) DESC) = 1
