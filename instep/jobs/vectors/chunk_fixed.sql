-- Up to 1000 characters from every 900th character of each document's source and text.
SELECT doc_id, (start // 900)::INTEGER AS chunk_id, substr(content, start + 1, 1000) AS chunk_text
FROM (SELECT doc_id, source || chr(10) || text AS content,
             unnest(range(0, length(content), 900)) AS start
      FROM documents)
