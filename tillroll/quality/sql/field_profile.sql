WITH counts AS (
    SELECT field_name, cell, count(*) AS n
    FROM receipt_rows UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(*)))
    GROUP BY ALL
    UNION ALL
    SELECT column_name, NULL, 0 FROM (DESCRIBE receipt_rows)
)
SELECT field_name,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(n) FILTER (cell = ''), 0)::BIGINT AS empty_count,
    count(*) FILTER (cell <> '') AS distinct_count,
    (max(length(cell)) FILTER (cell <> ''))::INTEGER AS max_length,
    first(cell ORDER BY n DESC, cell) FILTER (cell <> '') AS top_value,
    coalesce(max(n) FILTER (cell <> ''), 0) AS top_count
FROM counts
GROUP BY field_name
