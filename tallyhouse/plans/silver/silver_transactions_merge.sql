-- with: payment_rows = all_payment_rows
-- uses: silver_transactions
SELECT * FROM silver_transactions
