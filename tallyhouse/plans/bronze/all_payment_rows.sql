-- uses: bronze_transactions
SELECT * FROM transaction_feed UNION ALL BY NAME SELECT * FROM bronze_transactions
