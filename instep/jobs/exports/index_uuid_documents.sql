-- The latest version of each response, with the version 5 UUID of its hashed key.
WITH newest AS (
    SELECT *, sha1(unhex(repeat('00', 16)
                         || sha256('form_id' || form_id || 'response_id' || response_id))) AS h
    FROM form_responses
    QUALIFY row_number() OVER (PARTITION BY form_id, response_id ORDER BY visible_at DESC) = 1
)
SELECT form_id, response_id,
       printf('%s-%s-5%s-%x%s-%s', h[1:8], h[9:12], h[14:16],
              8 + ('0x' || h[17])::INTEGER % 4, h[18:20], h[21:32]) AS doc_id,
       submitted_at, visible_at, answers
FROM newest
