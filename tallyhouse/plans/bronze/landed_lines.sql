-- The archived lines with their file's landing time, and as JSON where they are one object.
SELECT
    folder,
    file_name AS _source_file,
    min(landed_at) OVER (PARTITION BY folder, file_name) AS _ingested_at,
    line_text,
    regexp_full_match(line_text, '[ \t]*') AS is_blank,
    CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text END
        AS doc
FROM landing_lines
WHERE folder IN ('raw/transactions', 'raw/customers_cdc', 'raw/merchants')
