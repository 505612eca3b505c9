-- with: payment_rows = bronze_transactions
-- uses: gold_daily_kpis
SELECT * FROM gold_daily_kpis
