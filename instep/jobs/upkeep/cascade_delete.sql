-- Every current row, and its distance from a row that a request deletes.
WITH RECURSIVE newest AS (
    SELECT *, TRY_CAST(payload AS JSON) AS doc FROM sync_messages
    WHERE kind = 'insert' AND row_id IS NOT NULL AND json_type(doc) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY seq DESC) = 1
),
doomed AS (
    SELECT table_name, row_id, 0 AS depth FROM newest
    WHERE table_name = 'cloud_volumes' AND (doc ->> 'region') IN ('west-2', 'east-1')
       OR table_name = 'cloud_users' AND (doc ->> 'account_id') = '004200770019'
    UNION
    SELECT n.table_name, n.row_id, depth + 1
    FROM newest n JOIN table_specs s USING (table_name)
    JOIN doomed d ON d.table_name = s.parent_table AND d.row_id = n.parent_id
)
SELECT table_name, row_id, seq, count(depth) > 0 AS deleted, min(depth) AS depth
FROM newest LEFT JOIN doomed USING (table_name, row_id)
GROUP BY ALL
