-- The text size and linked site of each post that is neither dead nor deleted.
SELECT seq, post_id, strlen(body_text) AS text_bytes,
       if(contains(url, '://'),
          translate(regexp_extract(url, '://([^/?#]*)', 1),
                    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
          NULL) AS site
FROM forum_posts
WHERE dead IS NOT TRUE AND deleted IS NOT TRUE
