-- uses: payments
SELECT
    *,
    sum(nb_transactions) OVER (PARTITION BY event_date, currency ORDER BY days_late)
        / sum(nb_transactions) OVER (PARTITION BY event_date, currency) AS share_known
FROM (
    SELECT
        event_date, currency,
        CAST(greatest(lag_us, 0) // 86400000000 AS INTEGER) AS days_late,
        count(*) AS nb_transactions,
        CAST(sum(paid) AS DECIMAL(22, 2)) AS revenue
    FROM payments
    GROUP BY ALL
)
