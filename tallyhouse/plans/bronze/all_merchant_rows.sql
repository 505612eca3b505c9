-- uses: bronze_merchants
SELECT * FROM merchant_feed UNION ALL BY NAME SELECT * FROM bronze_merchants
