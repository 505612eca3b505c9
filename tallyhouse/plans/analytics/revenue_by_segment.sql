-- uses: matched_payments
SELECT
    CAST(date_trunc('month', event_date) AS DATE) AS month_start,
    city AS customer_city, kyc_level, category, currency,
    count(*) AS nb_transactions,
    count(paid) AS nb_success,
    count(*) FILTER (status = 'FAILED') AS nb_failed,
    CAST(sum(paid) AS DECIMAL(22, 2)) AS revenue,
    CAST(revenue AS DOUBLE) / nb_success AS avg_basket,
    ((20000 * nb_failed + nb_transactions) // (2 * nb_transactions)) / 10000 AS failure_rate
FROM matched_payments
GROUP BY month_start, city, kyc_level, category, currency
