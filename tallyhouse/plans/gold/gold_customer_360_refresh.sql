-- with: payment_rows = all_payment_rows, change_rows = all_change_rows
-- uses: gold_customer_360
SELECT * FROM gold_customer_360
