-- The chunks of each post's latest text, with the stand-in model's vectors.
WITH newest AS (
    FROM forum_posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY seq DESC) = 1
),
chunks AS (
    SELECT *, substr(body_text, start + 1, 1000) AS chunk_text, sha256(chunk_text) AS digest
    FROM (SELECT *, unnest(range(0, length(body_text), 900)) AS start FROM newest)
)
SELECT post_id, (start // 900)::INTEGER AS chunk_id, seq, chunk_text,
       [('0x' || substr(digest, 2 * n + 1, 2))::INTEGER / 256 FOR n IN range(8)]::FLOAT[]
           AS embedding
FROM chunks
