-- The five best-scored posts of 2022 that link to one site.
WITH newest AS (
    FROM forum_posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY seq DESC) = 1
)
SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, post_id)::INTEGER AS place,
       post_id, url, score
FROM newest
WHERE url ILIKE '%inkpanel.example%'
  AND posted_at AT TIME ZONE 'UTC' BETWEEN '2022-01-01' AND '2023-01-01'
QUALIFY place <= 5
