-- The rows of each run that break a declared not-null, unique or primary-key rule.
WITH sent AS (
    SELECT DISTINCT seq, run_id, table_name, TRY_CAST(payload AS JSON) AS doc
    FROM sync_messages WHERE kind = 'insert' AND json_type(doc) = 'OBJECT'
),
cells AS (
    SELECT seq, run_id, table_name, c.*, nullif(json_extract(doc, c.name)::VARCHAR, 'null') AS found
    FROM sent JOIN (SELECT table_name, unnest(column_specs) AS c FROM table_specs)
        USING (table_name)
),
checked AS (
    SELECT run_id, table_name, 'unique' AS rule, name AS column_names, [found] AS parts
    FROM cells WHERE is_unique AND found IS NOT NULL
    UNION ALL
    SELECT run_id, table_name, 'primary_key', string_agg(name, ',' ORDER BY pk_position),
           list(found ORDER BY pk_position)
    FROM cells WHERE pk_position IS NOT NULL
    GROUP BY run_id, table_name, seq HAVING count(found) = count(*)
),
broken AS (
    SELECT * EXCLUDE (parts) FROM checked
    QUALIFY count(*) OVER (PARTITION BY run_id, table_name, rule, column_names, parts) > 1
    UNION ALL
    SELECT run_id, table_name, 'not_null', name
    FROM cells WHERE (not_null OR pk_position IS NOT NULL) AND found IS NULL
)
SELECT *, count(*) AS bad_rows FROM broken GROUP BY ALL
