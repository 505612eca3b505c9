-- Every raw payment with its typed values and its reasons for rejection.
-- uses: payment_rows, readable_times
SELECT
    payment_rows.*,
    try_cast(
        regexp_extract(
            replace(amount, ',', '.'),
            '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$',
            1
        ) AS DECIMAL(12, 2)
    ) AS amount_clean,
    instant AS event_ts_clean,
    epoch_us(_ingested_at) - epoch_us(instant) AS lag_us,
    CASE WHEN transaction_id IS NULL THEN 'ligne_json_illisible' ELSE concat_ws(
        '|',
        CASE WHEN customer_id IS NULL THEN 'customer_id_null' END,
        CASE WHEN merchant_id IS NULL THEN 'merchant_id_null' END,
        CASE WHEN coalesce(amount_clean, 0) <= 0 THEN 'amount_invalide' END,
        CASE WHEN instant IS NULL THEN 'event_ts_invalide' END,
        CASE WHEN lag_us < -86400000000 THEN 'event_ts_futur' END,
        CASE
            WHEN coalesce(status, '') NOT IN ('SUCCESS', 'FAILED', 'PENDING') THEN 'status_invalide'
        END
    ) END AS rejection_reasons
FROM payment_rows
LEFT JOIN readable_times ON spelling = event_ts
