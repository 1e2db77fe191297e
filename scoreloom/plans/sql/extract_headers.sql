-- Each extract's column names.
SELECT file_name, fields AS header FROM split_lines WHERE line_no = 1
