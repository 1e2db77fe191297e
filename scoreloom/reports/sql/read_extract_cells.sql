-- The code fields that have a value.
SELECT file_name, user_id, code, column_no, value FROM code_fields WHERE value IS NOT NULL
