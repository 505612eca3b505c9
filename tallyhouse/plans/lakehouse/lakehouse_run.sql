-- with: payment_rows = all_payment_rows, change_rows = all_change_rows
-- with: merchant_rows = all_merchant_rows
-- uses: gold_daily_kpis, gold_merchant_performance, gold_customer_360
-- uses: silver_transactions_quarantine
SELECT
    table_name,
    split_part(table_name, '_', 1) AS layer,
    n_rows,
    CAST(euros AS DECIMAL(22, 2)) AS revenue_eur
FROM (
    SELECT 'bronze_transactions' AS table_name, count(*) AS n_rows, NULL AS euros FROM payment_rows
    UNION ALL SELECT 'bronze_customers_cdc', count(*), NULL FROM change_rows
    UNION ALL SELECT 'bronze_merchants', count(*), NULL FROM merchant_rows
    UNION ALL SELECT 'silver_merchants', count(*), NULL FROM silver_merchants
    UNION ALL SELECT 'silver_customers', count(*), NULL FROM silver_customers
    UNION ALL SELECT 'silver_transactions_quarantine', count(*), NULL
        FROM silver_transactions_quarantine
    UNION ALL SELECT 'silver_transactions', count(*), sum(paid) FILTER (currency = 'EUR')
        FROM payments
    UNION ALL SELECT 'gold_daily_kpis', count(*), sum(revenue) FILTER (currency = 'EUR')
        FROM gold_daily_kpis
    UNION ALL SELECT 'gold_merchant_performance', count(*), sum(revenue) FILTER (currency = 'EUR')
        FROM gold_merchant_performance
    UNION ALL SELECT 'gold_customer_360', count(*), sum(revenue) FILTER (currency = 'EUR')
        FROM gold_customer_360
)
