SELECT line_no, min(file_name) AS file_name, arg_min(clean_line, file_name) AS clean_line,
    count(*) - 1 AS displaced
FROM text_records
WHERE field_count >= 20
GROUP BY line_no
