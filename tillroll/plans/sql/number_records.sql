SELECT file_name, byte_offset, line_no
FROM numbered_lines
