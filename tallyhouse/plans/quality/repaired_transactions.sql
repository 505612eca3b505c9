-- The Silver payments if every row had been respelled from the start.
-- with: payment_rows = repaired_rows
-- uses: silver_transactions
SELECT * FROM silver_transactions
