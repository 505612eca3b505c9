-- uses: customer_periods, payments
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (
        SELECT
            customer_id,
            CAST(date_trunc('week', timezone('UTC', min(valid_from))) AS DATE) AS cohort_week
        FROM customer_periods
        GROUP BY customer_id
    )
)
SELECT
    cohort_week,
    CAST((event_date - cohort_week) // 7 AS INTEGER) AS weeks_since,
    cohort_size,
    count(DISTINCT customer_id) AS n_active,
    n_active / cohort_size AS retention
FROM payments JOIN members USING (customer_id)
WHERE status = 'SUCCESS' AND event_date >= cohort_week
GROUP BY cohort_week, weeks_since, cohort_size
