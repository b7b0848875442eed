-- The outcome of each id: its first final answer within six attempts, or else its last attempt.
WITH answers AS (
    SELECT *, coalesce(http_status <> 429 AND http_status < 500, false) AS is_final,
           json_type(TRY_CAST(body AS JSON)) AS kind
    FROM post_fetches WHERE attempt <= 6
    QUALIFY row_number() OVER (
        PARTITION BY post_id ORDER BY is_final DESC, if(is_final, attempt, -attempt)) = 1
)
SELECT post_id,
       CASE WHEN NOT is_final THEN 'gave_up'
            WHEN http_status = 200 AND kind = 'OBJECT' THEN 'loaded'
            WHEN http_status = 404 OR http_status = 200 AND kind = 'NULL' THEN 'missing'
            ELSE 'failed' END AS outcome,
       attempt, http_status, if(outcome = 'loaded', body, NULL) AS body
FROM answers
