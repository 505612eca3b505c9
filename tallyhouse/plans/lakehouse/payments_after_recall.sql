-- with: payment_rows = unrecalled_rows
-- uses: payments
SELECT * FROM payments
