-- uses: fraud_alerts, payments
SELECT
    transaction_id,
    scenario,
    CASE
        WHEN status = 'SUCCESS' THEN 'below_thresholds'
        WHEN status IS NOT NULL THEN 'not_successful'
        WHEN transaction_id IN (SELECT transaction_id FROM transaction_feed) THEN 'quarantined'
        ELSE 'unreadable'
    END AS cause
FROM (FROM fraud_truth ANTI JOIN fraud_alerts USING (transaction_id))
LEFT JOIN payments USING (transaction_id)
