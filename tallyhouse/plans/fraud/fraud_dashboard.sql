-- uses: fraud_alerts, payments, silver_merchants
SELECT
    CAST(date_trunc('week', event_date) AS DATE) AS week_start, category, currency,
    count(*) AS n_payments,
    CAST(sum(amount) AS DECIMAL(22, 2)) AS revenue,
    count(*) FILTER (is_alerted) AS n_alerted,
    CAST(coalesce(sum(amount) FILTER (is_alerted), 0) AS DECIMAL(22, 2)) AS amount_at_risk,
    count(DISTINCT customer_id) FILTER (is_alerted) AS n_alerted_customers,
    CAST(amount_at_risk AS DOUBLE) / CAST(revenue AS DOUBLE) AS risk_share
FROM (
    SELECT *, transaction_id IN (SELECT transaction_id FROM fraud_alerts) AS is_alerted
    FROM payments
)
LEFT JOIN silver_merchants USING (merchant_id)
WHERE status = 'SUCCESS'
GROUP BY week_start, category, currency
