SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS line_no, line_text FROM change_lines
