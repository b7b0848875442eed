-- The last version of each record of four lists, for each merchant that has locations.
WITH RECURSIVE good AS (
    SELECT DISTINCT endpoint, scope_id, page_token, TRY_CAST(body AS JSON) AS doc
    FROM api_pages
    WHERE endpoint IN ('refunds', 'disputes', 'payouts', 'bookings')
      AND http_status = 200 AND json_type(doc) = 'OBJECT'
),
walk AS (
    SELECT endpoint, scope_id, doc, [page_token] AS seen FROM good WHERE page_token = ''
    UNION ALL
    SELECT endpoint, scope_id, g.doc, list_append(seen, page_token)
    FROM walk w JOIN good g USING (endpoint, scope_id)
    WHERE json_type(w.doc, 'cursor') = 'VARCHAR' AND page_token = (w.doc ->> 'cursor')
      AND NOT list_contains(seen, page_token)
),
elements AS (
    SELECT endpoint, scope_id, len(seen) AS page_no,
           unnest(items) AS r, generate_subscripts(items, 1) AS place
    FROM (SELECT *, TRY_CAST(json_extract(doc, endpoint) AS JSON[]) AS items FROM walk)
),
records AS (
    SELECT endpoint, scope_id, r ->> 'id' AS id, r FROM elements
    WHERE json_type(r, 'id') = 'VARCHAR'
    QUALIFY row_number() OVER (
        PARTITION BY endpoint, scope_id, id ORDER BY page_no DESC, place DESC) = 1
)
SELECT endpoint AS table_name, scope_id AS client_id, id AS record_id,
       if(json_type(r, 'location_id') = 'VARCHAR', r ->> 'location_id', NULL) AS location_id,
       if(json_type(r, 'created_at') = 'VARCHAR', r ->> 'created_at', NULL) AS created_at,
       if(json_type(r, '$.amount_money.amount') LIKE '%BIGINT',
          r ->> '$.amount_money.amount', NULL)::BIGINT AS amount
FROM records
WHERE scope_id IN (SELECT scope_id FROM api_pages WHERE endpoint = 'locations')
