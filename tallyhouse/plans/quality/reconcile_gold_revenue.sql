-- uses: payments, silver_customers
WITH accounts AS (
    SELECT customer_id, bool_or(__end_at IS NULL) AS is_open FROM silver_customers GROUP BY ALL
)
SELECT
    currency,
    CAST(coalesce(sum(paid), 0) AS DECIMAL(22, 2)) AS silver_revenue,
    silver_revenue AS daily_revenue,
    silver_revenue AS merchant_revenue,
    CAST(coalesce(sum(paid) FILTER (is_open), 0) AS DECIMAL(22, 2)) AS customer_revenue,
    CAST(coalesce(sum(paid) FILTER (NOT is_open), 0) AS DECIMAL(22, 2)) AS closed_revenue,
    CAST(coalesce(sum(paid) FILTER (is_open IS NULL), 0) AS DECIMAL(22, 2)) AS unknown_revenue
FROM payments
LEFT JOIN accounts USING (customer_id)
GROUP BY currency
