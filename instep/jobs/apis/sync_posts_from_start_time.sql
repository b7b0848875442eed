-- The posts in the three id ranges that the runs' start times lead to.
WITH answers AS (
    SELECT post_id, http_status, TRY_CAST(body AS JSON) AS doc
    FROM post_fetches WHERE attempt <= 6 AND http_status <> 429 AND http_status < 500
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY attempt) = 1
),
posts AS (
    SELECT post_id,
           to_timestamp(if(json_type(doc, 'time') LIKE '%BIGINT', doc ->> 'time', NULL)::BIGINT)
               AS posted_at,
           max(posted_at) OVER (ORDER BY post_id) AT TIME ZONE 'UTC' AS reached
    FROM answers WHERE http_status = 200 AND json_type(doc) = 'OBJECT'
)
SELECT post_id, posted_at,
       CASE WHEN reached >= '2023-01-01' THEN 3
            WHEN reached >= '2022-10-01' THEN 2
            WHEN reached >= '2022-01-01' AND reached < '2022-04-01' THEN 1 END AS run_no
FROM posts
WHERE run_no IS NOT NULL
