-- uses: repaired_transactions, silver_transactions
SELECT * FROM repaired_transactions ANTI JOIN silver_transactions USING (transaction_id)
