-- uses: payments
SELECT
    transaction_id,
    lag(transaction_id) OVER alike AS previous_transaction_id,
    customer_id, merchant_id, amount, currency,
    (event_us - lag(event_us) OVER alike) / 1e6 AS gap_seconds
FROM payments
WHERE status = 'SUCCESS'
WINDOW alike AS (
    PARTITION BY customer_id, merchant_id, amount, currency ORDER BY event_us, transaction_id
)
QUALIFY gap_seconds <= 60
