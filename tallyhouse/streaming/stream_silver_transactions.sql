-- uses: silver_transactions
SELECT * FROM silver_transactions
