-- uses: classified_rows
SELECT * FROM (
    SELECT
        transaction_id, customer_id, merchant_id, amount, status, event_ts,
        concat_ws(
            '|',
            nullif(rejection_reasons, ''),
            CASE WHEN transaction_id IS NOT NULL AND amount LIKE '%,%' THEN 'amount_virgule' END,
            CASE
                WHEN transaction_id IS NOT NULL AND merchant_id IS NOT NULL AND merchant_id NOT IN (
                    SELECT merchant_id FROM merchant_feed WHERE merchant_id IS NOT NULL
                ) THEN 'merchant_inconnu'
            END
        ) AS rejection_reasons,
        _source_file, _ingested_at
    FROM classified_rows
)
WHERE rejection_reasons <> ''
