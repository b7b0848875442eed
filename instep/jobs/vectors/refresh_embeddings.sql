-- The chunks of each post's text in the last load that has it.
WITH newest AS (
    SELECT *, if(sync_time < TIMESTAMPTZ '2022-07-01 00:00:00+00', 1, 2) AS load_no FROM forum_posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY load_no DESC, seq DESC) = 1
),
chunks AS (
    SELECT *, substr(body_text, start + 1, 1000) AS chunk_text, sha256(chunk_text) AS digest
    FROM (SELECT *, unnest(range(0, length(body_text), 900)) AS start FROM newest)
)
SELECT post_id, (start // 900)::INTEGER AS chunk_id, chunk_text,
       [('0x' || substr(digest, 2 * n + 1, 2))::INTEGER / 256 FOR n IN range(8)]::FLOAT[]
           AS embedding,
       load_no
FROM chunks
