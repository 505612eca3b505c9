-- For each successful payment and length of period, the fullest such period that it lies in.
-- uses: payments
SELECT
    *,
    max(starting_here) OVER (
        PARTITION BY customer_id, period_seconds ORDER BY event_us
        RANGE BETWEEN period_seconds * 1000000 PRECEDING AND CURRENT ROW
    ) AS n_burst
FROM (
    SELECT
        *,
        count(*) OVER (
            PARTITION BY customer_id, period_seconds ORDER BY event_us
            RANGE BETWEEN CURRENT ROW AND period_seconds * 1000000 FOLLOWING
        ) AS starting_here
    FROM (SELECT *, unnest([60, 120, 300, 600]) AS period_seconds FROM payments)
    WHERE paid IS NOT NULL
)
