-- The figures per merchant and currency, and per customer and currency; the other id is null.
-- uses: payments
SELECT
    merchant_id, customer_id, currency,
    count(*) AS nb_transactions,
    count(paid) AS nb_success,
    count(*) FILTER (status = 'FAILED') AS nb_failed,
    CAST(sum(paid) AS DECIMAL(22, 2)) AS revenue,
    CAST(revenue AS DOUBLE) / nb_success AS avg_basket,
    ((20000 * nb_failed + nb_transactions) // (2 * nb_transactions)) / 10000 AS failure_rate,
    min(event_ts) AS first_transaction_at,
    max(event_ts) AS last_transaction_at
FROM payments
GROUP BY GROUPING SETS ((merchant_id, currency), (customer_id, currency))
