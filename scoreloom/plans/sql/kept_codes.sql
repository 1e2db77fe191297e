-- The interest codes to label.
SELECT DISTINCT code FROM keep_list WHERE code IS NOT NULL
