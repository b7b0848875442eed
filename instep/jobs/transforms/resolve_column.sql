-- The integer `time` of each successful fetch, as an instant in the years 1 to 9999.
WITH fetched AS (
    SELECT post_id, attempt, TRY_CAST(body AS JSON) AS doc,
           if(json_type(doc, 'time') LIKE '%BIGINT', doc ->> 'time', NULL)::HUGEINT AS seconds
    FROM post_fetches WHERE http_status = 200
)
SELECT post_id, attempt,
       to_timestamp(if(seconds BETWEEN -62135596800 AND 253402300799, seconds, NULL)) AS posted_at
FROM fetched
