-- with: silver_transactions = timely_transactions
-- uses: gold_daily_kpis
SELECT * FROM gold_daily_kpis
