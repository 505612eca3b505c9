-- uses: fraud_alerts, payments
WITH alerted AS (
    SELECT DISTINCT transaction_id, unnest([rule_name, 'any']) AS kind FROM fraud_alerts
),
confirmed AS (SELECT DISTINCT transaction_id, unnest([scenario, 'any']) AS kind FROM fraud_truth),
counts AS (
    SELECT
        rule_name,
        (SELECT count(*) FROM alerted WHERE kind = rule_name) AS n_alerted,
        (SELECT count(*) FROM confirmed WHERE kind = rule_name) AS n_true,
        (SELECT count(*) FROM confirmed JOIN payments USING (transaction_id) WHERE kind = rule_name)
            AS n_true_in_silver,
        (SELECT count(*) FROM confirmed NATURAL JOIN alerted WHERE kind = rule_name) AS n_hits
    FROM (SELECT unnest(['burst', 'big_amount', 'any']) AS rule_name)
)
SELECT
    *,
    n_hits / nullif(n_alerted, 0) AS precision_rate,
    n_hits / nullif(n_true, 0) AS recall_rate,
    n_hits / nullif(n_true_in_silver, 0) AS recall_in_silver
FROM counts
