SELECT file_name, line_no, field_count, raw_line
FROM text_records
WHERE field_count < 20
