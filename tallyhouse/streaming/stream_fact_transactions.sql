-- uses: matched_payments
SELECT transaction_id, customer_id, event_ts, customer_start_at, version_match, city, kyc_level
FROM matched_payments
