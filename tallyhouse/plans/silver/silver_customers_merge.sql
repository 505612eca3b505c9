-- with: change_rows = all_change_rows
-- uses: silver_customers
SELECT * FROM silver_customers
