-- The three authors with the most comments in 2022.
WITH newest AS (
    FROM forum_posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY seq DESC) = 1
)
SELECT row_number() OVER (ORDER BY count(*) DESC, author)::INTEGER AS place,
       author, count(*) AS comments
FROM newest
WHERE post_type = 'comment' AND author <> ''
  AND posted_at AT TIME ZONE 'UTC' BETWEEN '2022-01-01' AND '2023-01-01'
GROUP BY author
QUALIFY place <= 3
