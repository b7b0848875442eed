-- The repositories of each login's workspaces, found by the workspace's name.
WITH RECURSIVE good AS (
    SELECT DISTINCT endpoint, scope_id, page_token, TRY_CAST(body AS JSON) AS doc
    FROM api_pages
    WHERE endpoint IN ('workspaces', 'repositories')
      AND http_status = 200 AND json_type(doc) = 'OBJECT'
),
walk AS (
    SELECT endpoint, scope_id, doc, [page_token] AS seen FROM good WHERE page_token = ''
    UNION ALL
    SELECT endpoint, scope_id, g.doc, list_append(seen, page_token)
    FROM walk w JOIN good g USING (endpoint, scope_id)
    WHERE json_type(w.doc, 'next') = 'VARCHAR' AND page_token = (w.doc ->> 'next')
      AND NOT list_contains(seen, page_token)
),
elements AS (
    SELECT endpoint, scope_id, len(seen) AS page_no,
           unnest(items) AS r, generate_subscripts(items, 1) AS place
    FROM (SELECT *, TRY_CAST(json_extract(doc, 'values') AS JSON[]) AS items FROM walk)
),
records AS (
    SELECT endpoint, scope_id, r ->> 'uuid' AS id, r FROM elements
    WHERE json_type(r, 'uuid') = 'VARCHAR'
    QUALIFY row_number() OVER (
        PARTITION BY endpoint, scope_id, id ORDER BY page_no DESC, place DESC) = 1
)
SELECT w.scope_id AS login, w.id AS workspace_uuid, c.id AS repository_uuid,
       c.scope_id AS workspace_name,
       if(json_type(c.r, 'full_name') = 'VARCHAR', c.r ->> 'full_name', NULL) AS full_name,
       if(json_type(c.r, 'language') = 'VARCHAR', c.r ->> 'language', NULL) AS language,
       if(json_type(c.r, 'is_private') = 'BOOLEAN', c.r ->> 'is_private', NULL)::BOOLEAN
           AS is_private,
       if(json_type(c.r, 'size') LIKE '%BIGINT', c.r ->> 'size', NULL)::BIGINT AS size_bytes,
       TRY_CAST(regexp_extract(c.r ->> 'created_on', '^[\d-]{10}T[\d:.]{8,}(Z|[+-][\d:]{5})$')
                AS TIMESTAMPTZ) AS created_on
FROM records w JOIN records c ON c.scope_id = (w.r ->> 'name')
WHERE w.endpoint = 'workspaces' AND json_type(w.r, 'name') = 'VARCHAR'
  AND c.endpoint = 'repositories'
