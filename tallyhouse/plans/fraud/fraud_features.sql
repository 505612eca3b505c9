-- uses: payments
SELECT
    transaction_id,
    customer_id,
    count(*) OVER (own RANGE BETWEEN 120000000 PRECEDING AND 1 PRECEDING) AS n_prev_2m,
    count(*) OVER (own RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING) AS n_prev_1h,
    count(*) OVER (own RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING) AS n_prev_24h,
    count(*) FILTER (status = 'FAILED')
        OVER (own RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING) AS n_failed_24h,
    (event_us - max(event_us) OVER (own RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) / 1e6
        AS seconds_since_prev,
    CAST(amount AS DOUBLE) / avg(CAST(paid AS DOUBLE)) OVER (
        PARTITION BY customer_id, currency ORDER BY event_us
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS amount_ratio,
    event_us = min(event_us) OVER (PARTITION BY customer_id, merchant_id) AS is_new_merchant
FROM payments
WINDOW own AS (PARTITION BY customer_id ORDER BY event_us)
