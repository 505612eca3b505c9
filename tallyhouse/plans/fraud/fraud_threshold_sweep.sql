-- uses: burst_sizes, payments
WITH confirmed AS (
    SELECT transaction_id
    FROM fraud_truth JOIN payments USING (transaction_id)
    WHERE scenario = 'burst'
),
grid AS (
    SELECT *, unnest([5, 10, 15, 20]) AS min_payments
    FROM (SELECT unnest([60, 120, 300, 600]) AS period_seconds)
),
counts AS (
    SELECT
        period_seconds, min_payments,
        count(*) FILTER (n_burst >= min_payments) AS n_alerted,
        (SELECT count(*) FROM confirmed) AS n_true,
        count(confirmed.transaction_id) FILTER (n_burst >= min_payments) AS n_hits
    FROM grid
    LEFT JOIN burst_sizes USING (period_seconds)
    LEFT JOIN confirmed USING (transaction_id)
    GROUP BY period_seconds, min_payments
)
SELECT
    *,
    n_hits / nullif(n_alerted, 0) AS precision_rate,
    n_hits / nullif(n_true, 0) AS recall_rate,
    2 * n_hits / nullif(n_alerted + n_true, 0) AS f1
FROM counts
