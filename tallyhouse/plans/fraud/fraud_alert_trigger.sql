-- uses: fraud_alerts, payments
SELECT *, 1000 * n_alerts / n_payments AS alerts_per_thousand
FROM (
    SELECT
        CAST(timezone('UTC', event_ts) AS DATE) AS event_date,
        rule_name,
        count(*) AS n_alerts,
        count(DISTINCT customer_id) AS n_customers
    FROM fraud_alerts
    GROUP BY ALL
)
JOIN (SELECT event_date, count(*) AS n_payments FROM payments GROUP BY ALL) USING (event_date)
WHERE alerts_per_thousand > 2
