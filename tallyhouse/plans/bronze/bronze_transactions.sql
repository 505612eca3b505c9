-- uses: landed_lines
SELECT
    doc ->> 'transaction_id' AS transaction_id,
    doc ->> 'customer_id' AS customer_id,
    doc ->> 'merchant_id' AS merchant_id,
    doc ->> 'amount' AS amount,
    doc ->> 'currency' AS currency,
    doc ->> 'channel' AS channel,
    doc ->> 'status' AS status,
    doc ->> 'event_ts' AS event_ts,
    doc ->> 'device_os' AS device_os,
    CASE WHEN doc IS NULL THEN line_text END AS _rescued_data,
    _source_file,
    _ingested_at
FROM landed_lines
WHERE folder = 'raw/transactions' AND NOT is_blank
