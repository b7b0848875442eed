-- Each row's last insert, unless a later delete matches it. Tests every row against every delete.
WITH newest AS (
    SELECT table_name, row_id, seq, payload, TRY_CAST(payload AS JSON) AS doc
    FROM sync_messages
    WHERE kind = 'insert' AND row_id IS NOT NULL AND json_type(doc) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY seq DESC) = 1
),
deletes AS (SELECT DISTINCT table_name, seq, where_groups FROM sync_messages WHERE kind = 'delete'),
terms AS (
    SELECT table_name, seq, group_no, g.joiner, unnest(g.terms) AS term
    FROM (SELECT *, unnest(where_groups) AS g, generate_subscripts(where_groups, 1) AS group_no
          FROM deletes)
),
tested AS (
    SELECT n.seq AS row_seq, t.seq AS delete_seq, group_no, joiner,
           coalesce(json_type(doc, term.column_name) = 'VARCHAR'
                    AND (doc ->> term.column_name) = term.match_text, false) AS holds
    FROM newest n JOIN terms t ON n.table_name = t.table_name AND t.seq > n.seq
),
spared AS (
    SELECT row_seq, delete_seq FROM tested
    GROUP BY row_seq, delete_seq, group_no, joiner
    HAVING NOT if(joiner = 'OR', bool_or(holds), bool_and(holds))
),
deleted AS (
    SELECT n.seq AS row_seq, d.seq
    FROM newest n JOIN deletes d ON n.table_name = d.table_name AND d.seq > n.seq
    EXCEPT
    FROM spared
)
SELECT table_name, row_id, seq, payload FROM newest WHERE seq NOT IN (SELECT row_seq FROM deleted)
