-- uses: bronze_customers_cdc
SELECT * FROM customer_feed UNION ALL BY NAME SELECT * FROM bronze_customers_cdc
