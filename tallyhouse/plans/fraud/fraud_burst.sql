-- uses: burst_sizes
SELECT transaction_id, customer_id, merchant_id, event_ts, n_burst
FROM burst_sizes
WHERE period_seconds = 120 AND n_burst >= 10
