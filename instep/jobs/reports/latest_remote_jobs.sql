-- The three newest job posts whose title mentions remote work.
WITH newest AS (
    FROM forum_posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY seq DESC) = 1
)
SELECT row_number() OVER (ORDER BY posted_at DESC NULLS LAST, post_id)::INTEGER AS place,
       post_id, posted_at, title
FROM newest
WHERE post_type = 'job' AND title ILIKE '%remote%'
QUALIFY place <= 3
