WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents WHERE text <> ''
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM split
    )
), spread AS (
    SELECT bare, bare <> '' AND count(DISTINCT source) >= 5 AS removed FROM lines GROUP BY bare
)
SELECT doc_id,
       coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '') AS text,
       count(line) AS n_lines,
       count(line) FILTER (removed) AS n_removed
FROM documents
LEFT JOIN lines USING (doc_id)
LEFT JOIN spread USING (bare)
GROUP BY doc_id
