-- How many posts mention each of two terms in their title or text.
WITH newest AS (
    FROM forum_posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY seq DESC) = 1
)
SELECT term, count(post_id) AS mentions
FROM (VALUES ('data engineer'), ('software engineer')) AS terms(term)
LEFT JOIN newest ON title ILIKE '%' || term || '%' OR body_text ILIKE '%' || term || '%'
GROUP BY term
