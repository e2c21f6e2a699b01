WITH lines AS (
    SELECT doc_id, source, site_pages, unnest(string_split(text, chr(10))) AS line,
        generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM (SELECT *, count(*) OVER (PARTITION BY source) AS site_pages FROM documents)
    WHERE text <> ''),
judged AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, content) AS pages,
        content <> '' AND pages >= 3 AND 100 * pages > 2 * site_pages AS dropped
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines)),
cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped_lines,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS kept
    FROM judged
    GROUP BY doc_id)
SELECT doc_id, source, coalesce(kept, text) AS text, coalesce(n_lines, 0) AS n_lines,
    coalesce(n_dropped_lines, 0) AS n_dropped_lines
FROM (SELECT doc_id, source, text FROM documents) LEFT JOIN cleaned USING (doc_id)
