-- uses: landed_lines
SELECT
    doc ->> 'merchant_id' AS merchant_id,
    doc ->> 'merchant_name' AS merchant_name,
    doc ->> 'category' AS category,
    doc ->> 'city' AS city,
    doc ->> 'onboarded_at' AS onboarded_at,
    CASE WHEN doc IS NULL THEN line_text END AS _rescued_data,
    _source_file,
    _ingested_at
FROM landed_lines
WHERE folder = 'raw/merchants' AND NOT is_blank
