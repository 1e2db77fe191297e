-- The named scores outside the private family.
SELECT * FROM named_scores WHERE parent_name NOT LIKE 'tags_private%'
