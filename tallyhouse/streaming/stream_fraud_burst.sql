-- with: silver_transactions = timely_transactions
-- uses: fraud_burst
SELECT transaction_id, customer_id, event_ts FROM fraud_burst
