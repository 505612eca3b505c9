-- uses: payments_after_recall, payments
SELECT
    merchant_id, currency,
    count(*) FILTER (is_old AND moved) AS n_withdrawn,
    count(*) FILTER (NOT is_old AND moved) AS n_promoted,
    nullif(count(*) FILTER (is_old), 0) AS old_transactions,
    nullif(count(*) FILTER (NOT is_old), 0) AS new_transactions,
    CAST(sum(paid) FILTER (is_old) AS DECIMAL(22, 2)) AS old_revenue,
    CAST(sum(paid) FILTER (NOT is_old) AS DECIMAL(22, 2)) AS new_revenue,
    min(event_ts) FILTER (NOT is_old) AS first_transaction_at,
    max(event_ts) FILTER (NOT is_old) AS last_transaction_at
FROM (
    SELECT *, count(*) OVER (PARTITION BY transaction_id, _source_file) = 1 AS moved
    FROM (
        SELECT *, true AS is_old FROM payments UNION ALL SELECT *, false FROM payments_after_recall
    )
)
GROUP BY merchant_id, currency
HAVING bool_or(moved)
