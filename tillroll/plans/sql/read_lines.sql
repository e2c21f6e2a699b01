SELECT file_name, line_no, raw_line
FROM numbered_lines
