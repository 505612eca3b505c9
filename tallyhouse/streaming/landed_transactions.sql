-- The Silver payments of the landed files alone.
-- with: payment_rows = bronze_transactions
-- uses: silver_transactions
SELECT * FROM silver_transactions
