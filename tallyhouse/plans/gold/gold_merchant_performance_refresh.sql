-- with: payment_rows = all_payment_rows, merchant_rows = all_merchant_rows
-- uses: gold_merchant_performance
SELECT * FROM gold_merchant_performance
