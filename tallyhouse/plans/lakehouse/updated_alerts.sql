-- The alerts, once the landed files are ingested.
-- with: payment_rows = all_payment_rows, change_rows = all_change_rows
-- with: merchant_rows = all_merchant_rows
-- uses: fraud_alerts
SELECT * FROM fraud_alerts
