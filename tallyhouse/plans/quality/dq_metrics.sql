-- uses: classified_rows, valid_copies, cdc_stale_events
WITH expectations AS (
    SELECT
        unnest([
            'ligne_json_illisible', 'customer_id_null', 'merchant_id_null', 'amount_invalide',
            'event_ts_invalide', 'event_ts_futur', 'status_invalide'
        ]) AS expectation,
        'quarantine' AS on_failure
    UNION ALL SELECT 'duplicate_id', 'drop'
    UNION ALL
    SELECT unnest(['late_arrival', 'comma_amount', 'unknown_merchant', 'stale_change']), 'warn'
),
failures AS (
    SELECT unnest(string_split(rejection_reasons, '|')) AS failed FROM classified_rows
    UNION ALL SELECT 'duplicate_id' FROM valid_copies WHERE copy_no > 1
    UNION ALL SELECT 'late_arrival' FROM classified_rows WHERE lag_us >= 86400000000
    UNION ALL SELECT 'comma_amount' FROM transaction_feed WHERE amount LIKE '%,%'
    UNION ALL SELECT 'stale_change' FROM cdc_stale_events
    UNION ALL SELECT 'unknown_merchant'
        FROM transaction_feed ANTI JOIN merchant_feed USING (merchant_id)
        WHERE merchant_id IS NOT NULL
)
SELECT *, n_failed / nullif(n_checked, 0) AS failed_share
FROM (
    SELECT
        *,
        CASE expectation
            WHEN 'stale_change' THEN (SELECT count(*) FROM customer_feed)
            ELSE (SELECT count(*) FROM transaction_feed)
        END AS n_checked,
        (SELECT count(*) FROM failures WHERE failed = expectation) AS n_failed
    FROM expectations
)
