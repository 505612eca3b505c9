-- uses: fraud_burst
WITH gaps AS (
    SELECT
        *,
        epoch_us(event_ts)
            - lag(epoch_us(event_ts)) OVER (PARTITION BY customer_id ORDER BY event_ts) AS gap
    FROM fraud_burst
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (gap > 120000000) OVER (PARTITION BY customer_id ORDER BY event_ts)
            AS case_no
    FROM gaps
)
SELECT
    customer_id,
    min(event_ts) AS case_start,
    max(event_ts) AS case_end,
    count(*) AS n_payments,
    count(DISTINCT merchant_id) AS n_merchants,
    max(n_burst) AS peak_burst
FROM numbered
GROUP BY customer_id, case_no
