-- Every post as it went in, with copies read once.
SELECT DISTINCT * FROM forum_posts
