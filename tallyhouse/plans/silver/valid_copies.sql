-- The valid rows, typed, and numbered per id in the order in which they are preferred.
-- uses: classified_rows
SELECT
    transaction_id, customer_id, merchant_id, amount_clean AS amount, currency, channel, status,
    event_ts_clean AS event_ts, device_os, _source_file, _ingested_at,
    row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY _ingested_at, _source_file, customer_id, merchant_id, amount_clean,
            currency NULLS FIRST, channel NULLS FIRST, status, event_ts_clean, device_os NULLS FIRST
    ) AS copy_no
FROM classified_rows
WHERE rejection_reasons = ''
