-- uses: merged_daily_kpis, silver_transactions_merge, silver_transactions
WITH changed AS (
    (FROM silver_transactions_merge EXCEPT FROM silver_transactions)
    UNION ALL (FROM silver_transactions EXCEPT FROM silver_transactions_merge)
)
SELECT *, event_date IN (SELECT CAST(timezone('UTC', event_ts) AS DATE) FROM changed) AS refreshed
FROM merged_daily_kpis
