-- uses: landed_lines
SELECT
    doc ->> 'customer_id' AS customer_id,
    doc ->> 'op' AS op,
    CASE WHEN json_type(doc, 'seq') LIKE '%BIGINT' THEN try_cast(doc ->> 'seq' AS BIGINT) END
        AS seq,
    doc ->> 'changed_at' AS changed_at,
    doc ->> 'full_name' AS full_name,
    doc ->> 'phone' AS phone,
    doc ->> 'city' AS city,
    doc ->> 'kyc_level' AS kyc_level,
    doc ->> 'status' AS status,
    doc ->> 'created_at' AS created_at,
    CASE
        WHEN doc IS NULL OR (seq IS NULL AND (doc ->> 'seq') IS NOT NULL) THEN line_text
    END AS _rescued_data,
    _source_file,
    _ingested_at
FROM landed_lines
WHERE folder = 'raw/customers_cdc' AND NOT is_blank
