-- The facts once the landed customer changes and merchant records are known.
-- with: change_rows = all_change_rows, merchant_rows = all_merchant_rows
-- uses: matched_payments
SELECT * FROM matched_payments
