-- uses: customer_periods
WITH days AS (
    SELECT DATE '2025-11-10' + CAST(number AS INTEGER) AS snapshot_date FROM range(56) AS _(number)
)
SELECT snapshot_date, city, kyc_level, count(*) AS n_customers
FROM (SELECT *, timezone('UTC', CAST(snapshot_date + 1 AS TIMESTAMP)) AS midnight FROM days)
JOIN customer_periods ON valid_from < midnight AND midnight <= coalesce(valid_to, 'infinity')
GROUP BY ALL
