-- uses: landed_fields
SELECT
    _source_file,
    doc ->> 'transaction_id' AS transaction_id,
    field_name AS column_name,
    json_extract_string(doc, pointer) AS column_value
FROM landed_fields
WHERE folder = 'raw/transactions'
    AND regexp_full_match(field_name, '[a-z][a-z0-9_]*')
    AND field_name NOT IN (
        'transaction_id', 'customer_id', 'merchant_id', 'amount',
        'currency', 'channel', 'status', 'event_ts'
    )
    AND column_value IS NOT NULL
