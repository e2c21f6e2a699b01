SELECT file_name, count(*) AS line_count,
    count(*) FILTER (field_count < 20) AS incomplete_lines,
    count(*) FILTER (field_count > 20) AS overlong_lines,
    count(*) FILTER (field_count >= 20 AND item_name = '') AS empty_names,
    count(*) FILTER (field_count >= 20 AND item_name <> clean_name) AS respaced_names,
    count(*) FILTER (field_count >= 20 AND (units IS NULL OR amount IS NULL)) AS bad_number_lines,
    count(*) - count(DISTINCT raw_line) AS repeated_lines
FROM text_records
GROUP BY file_name
