-- The latest rows of two table trees, without those a later delete matches and their descendants.
WITH RECURSIVE chosen AS (
    FROM table_specs WHERE table_name IN ('cloud_volumes', 'cloud_users')
    UNION
    SELECT s.* FROM table_specs s JOIN chosen c ON s.parent_table = c.table_name
),
stored AS (
    SELECT table_name, row_id, parent_id, seq, sync_time, parent_table,
           TRY_CAST(payload AS JSON) AS doc,
           [c.name FOR c IN column_specs IF c.data_type = 'utf8'] AS text_columns
    FROM sync_messages JOIN sync_runs USING (run_id) JOIN chosen USING (table_name)
    WHERE kind = 'insert' AND row_id IS NOT NULL AND json_type(doc) = 'OBJECT'
    QUALIFY row_number() OVER (
        PARTITION BY table_name, row_id ORDER BY sync_time DESC, seq DESC) = 1
),
deletes AS (
    SELECT DISTINCT table_name, sync_time, seq, where_groups
    FROM sync_messages JOIN sync_runs USING (run_id) WHERE kind = 'delete'
),
terms AS (
    SELECT table_name, sync_time, seq, group_no, g.joiner, unnest(g.terms) AS term
    FROM (SELECT *, unnest(where_groups) AS g, generate_subscripts(where_groups, 1) AS group_no
          FROM deletes)
),
tested AS (
    SELECT s.seq AS row_seq, t.seq AS delete_seq, group_no, joiner,
           coalesce(list_contains(text_columns, term.column_name)
                    AND json_type(doc, term.column_name) = 'VARCHAR'
                    AND (doc ->> term.column_name) = term.match_text, false) AS holds
    FROM stored s JOIN terms t USING (table_name) WHERE (t.sync_time, t.seq) > (s.sync_time, s.seq)
),
matched AS (
    SELECT s.seq AS row_seq, d.seq
    FROM stored s JOIN deletes d USING (table_name)
    WHERE (d.sync_time, d.seq) > (s.sync_time, s.seq)
    EXCEPT
    SELECT row_seq, delete_seq FROM tested
    GROUP BY row_seq, delete_seq, group_no, joiner
    HAVING NOT if(joiner = 'OR', bool_or(holds), bool_and(holds))
),
doomed AS (
    SELECT table_name, row_id FROM stored WHERE seq IN (SELECT row_seq FROM matched)
    UNION
    SELECT s.table_name, s.row_id
    FROM stored s JOIN doomed d ON d.table_name = s.parent_table AND d.row_id = s.parent_id
)
SELECT table_name, row_id, parent_id, seq FROM stored ANTI JOIN doomed USING (table_name, row_id)
