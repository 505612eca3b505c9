-- uses: classified_rows
SELECT
    transaction_id, customer_id, merchant_id, amount, status, event_ts,
    rejection_reasons, _source_file, _ingested_at
FROM classified_rows
WHERE rejection_reasons <> ''
