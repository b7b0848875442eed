-- Every post with a positive id, decoded without coercion.
WITH answers AS (
    SELECT post_id, http_status, TRY_CAST(body AS JSON) AS doc
    FROM post_fetches
    WHERE post_id > 0 AND attempt <= 6 AND http_status <> 429 AND http_status < 500
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY attempt) = 1
)
SELECT post_id,
       if(json_type(doc, 'type') = 'VARCHAR', doc ->> 'type', NULL) AS post_type,
       if(json_type(doc, 'by') = 'VARCHAR', doc ->> 'by', NULL) AS author,
       to_timestamp(if(json_type(doc, 'time') LIKE '%BIGINT', doc ->> 'time', NULL)::BIGINT)
           AS posted_at,
       if(json_type(doc, 'title') = 'VARCHAR', doc ->> 'title', NULL) AS title,
       if(json_type(doc, 'text') = 'VARCHAR', doc ->> 'text', NULL) AS body_text,
       if(json_type(doc, 'url') = 'VARCHAR', doc ->> 'url', NULL) AS url,
       if(json_type(doc, 'score') LIKE '%BIGINT', doc ->> 'score', NULL)::BIGINT AS score,
       if(json_type(doc, 'parent') LIKE '%BIGINT', doc ->> 'parent', NULL)::BIGINT AS parent_id,
       if(json_type(doc, 'descendants') LIKE '%BIGINT', doc ->> 'descendants', NULL)::BIGINT
           AS descendants,
       if(json_type(doc, 'kids') = 'ARRAY', json_extract(doc, 'kids'), NULL)::BIGINT[] AS kids,
       if(json_type(doc, 'deleted') = 'BOOLEAN', doc ->> 'deleted', NULL)::BOOLEAN AS deleted,
       if(json_type(doc, 'dead') = 'BOOLEAN', doc ->> 'dead', NULL)::BOOLEAN AS dead
FROM answers
WHERE http_status = 200 AND json_type(doc) = 'OBJECT'
