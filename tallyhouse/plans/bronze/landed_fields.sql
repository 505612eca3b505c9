-- One row per readable line and top-level key.
-- uses: landed_lines
SELECT *, '/' || replace(replace(field_name, '~', '~0'), '/', '~1') AS pointer
FROM (SELECT *, unnest(list_distinct(json_keys(doc))) AS field_name FROM landed_lines)
