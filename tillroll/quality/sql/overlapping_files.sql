WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY file_name) AS size
    FROM (SELECT DISTINCT file_name, raw_line FROM text_records WHERE field_count >= 20)
)
SELECT a.file_name AS file_a, b.file_name AS file_b, a.size AS lines_a, b.size AS lines_b,
    count(*) AS shared_lines, count(*) = a.size AND count(*) = b.size AS same_content
FROM contents AS a JOIN contents AS b ON a.raw_line = b.raw_line AND a.file_name < b.file_name
GROUP BY a.file_name, b.file_name, a.size, b.size
HAVING 2 * count(*) >= least(a.size, b.size)
