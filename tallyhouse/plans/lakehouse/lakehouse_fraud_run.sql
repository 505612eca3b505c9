-- uses: updated_alerts, updated_trigger, updated_dashboard, fraud_alerts, fraud_alert_trigger
SELECT
    event_date, rule_name, counts.n_alerts, n_raised, n_withdrawn,
    was.n_alerts IS NOT NULL AS was_triggered,
    now.n_alerts IS NOT NULL AS is_triggered,
    (
        SELECT CAST(coalesce(sum(amount_at_risk), 0) AS DECIMAL(22, 2))
        FROM updated_dashboard
        WHERE currency = 'EUR' AND week_start = date_trunc('week', event_date)
    ) AS week_at_risk_eur
FROM (
    SELECT
        event_date, rule_name,
        count(now.score) AS n_alerts,
        count(*) FILTER (was.score IS NULL) AS n_raised,
        count(*) FILTER (now.score IS NULL) AS n_withdrawn
    FROM (SELECT *, CAST(timezone('UTC', event_ts) AS DATE) AS event_date FROM fraud_alerts) AS was
    FULL JOIN (
        SELECT *, CAST(timezone('UTC', event_ts) AS DATE) AS event_date FROM updated_alerts
    ) AS now USING (event_date, rule_name, transaction_id)
    GROUP BY ALL
) AS counts
LEFT JOIN fraud_alert_trigger AS was USING (event_date, rule_name)
LEFT JOIN updated_trigger AS now USING (event_date, rule_name)
