-- Every delivery of two incremental runs, and each record's latest.
WITH answers AS (
    FROM post_fetches
    WHERE post_id >= 1 AND attempt <= 6 AND http_status <> 429 AND http_status < 500
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY attempt) = 1
),
early AS (
    FROM form_responses WHERE visible_at < '2024-03-01 00:00:00+00' AND submitted_at IS NOT NULL
),
cursors AS (SELECT form_id, max(submitted_at) AS since FROM early GROUP BY form_id),
fetched AS (
    SELECT 1 AS run_no, * FROM early
    UNION ALL
    SELECT 2, r.* FROM form_responses r LEFT JOIN cursors USING (form_id)
    WHERE submitted_at >= coalesce(since, submitted_at)
),
deliveries AS (
    SELECT 'posts' AS table_name, '' AS form_id, post_id::VARCHAR AS record_id,
           if(post_id <= (SELECT max(post_id) // 2 FROM post_fetches), 1, 2) AS run_no,
           body AS content
    FROM answers WHERE http_status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
    UNION ALL
    (SELECT 'responses', form_id, response_id, run_no, answers FROM fetched
     QUALIFY row_number() OVER (
         PARTITION BY run_no, form_id, response_id ORDER BY visible_at DESC) = 1)
)
SELECT 'archive' AS destination, * FROM deliveries
UNION ALL
(SELECT 'current', * FROM deliveries
 QUALIFY run_no = max(run_no) OVER (PARTITION BY table_name, form_id, record_id))
