SELECT file_name, line_no || chr(9) || clean_line AS line
FROM text_records
WHERE field_count >= 20
