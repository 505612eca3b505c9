-- uses: landed_lines, landed_fields
SELECT
    folder, field_name,
    CASE json_type(doc, pointer)
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'number'
        WHEN 'UBIGINT' THEN 'number'
        WHEN 'DOUBLE' THEN 'number'
        ELSE lower(json_type(doc, pointer))
    END AS json_type,
    count(*) AS n_lines,
    min(_source_file) AS first_file,
    max(_source_file) AS last_file,
    min(min(_source_file)) OVER (PARTITION BY folder, field_name) > min(folder_start)
        AS is_new_field
FROM landed_fields
JOIN (
    SELECT folder, min(_source_file) AS folder_start
    FROM landed_lines
    WHERE doc IS NOT NULL
    GROUP BY ALL
) USING (folder)
GROUP BY 1, 2, 3
