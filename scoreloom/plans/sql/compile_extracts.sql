-- All records of all extracts, repeats kept.
SELECT * EXCLUDE (file_name, line_no) FROM record_summaries
