SELECT file_name, line_no, clean_line
FROM text_records
WHERE field_count >= 20
