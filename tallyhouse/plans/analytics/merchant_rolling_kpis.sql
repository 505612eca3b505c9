-- uses: agg_merchant_daily
SELECT
    event_date, merchant_id, currency, nb_transactions, nb_failed,
    CAST(coalesce(sum(nb_transactions) OVER baseline, 0) AS BIGINT) AS prior_transactions,
    CAST(coalesce(sum(nb_failed) OVER baseline, 0) AS BIGINT) AS prior_failed,
    CAST(coalesce(sum(revenue) OVER baseline, 0) AS DECIMAL(22, 2)) AS prior_revenue,
    prior_failed / nullif(prior_transactions, 0) AS prior_failure_rate,
    nb_failed >= 3 AND nb_failed * prior_transactions > 2 * prior_failed * nb_transactions
        AS failure_spike
FROM agg_merchant_daily
WINDOW baseline AS (
    PARTITION BY merchant_id, currency ORDER BY event_date
    RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
