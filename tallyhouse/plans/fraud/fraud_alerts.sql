-- uses: fraud_burst, fraud_big_amount, payments
SELECT transaction_id, rule_name, customer_id, merchant_id, event_ts, amount, currency, score
FROM (
    SELECT transaction_id, 'burst' AS rule_name, CAST(n_burst AS DOUBLE) AS score FROM fraud_burst
    UNION ALL SELECT transaction_id, 'big_amount', robust_z FROM fraud_big_amount
)
JOIN payments USING (transaction_id)
