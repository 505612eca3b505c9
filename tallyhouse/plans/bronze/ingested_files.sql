-- The Bronze rows of each landed file that has any.
-- uses: bronze_transactions, bronze_customers_cdc, bronze_merchants
SELECT folder, _source_file, _ingested_at, count(*) AS n_rows, count(_rescued_data) AS n_rescued
FROM (
    SELECT 'raw/transactions' AS folder, COLUMNS('^_') FROM bronze_transactions
    UNION ALL SELECT 'raw/customers_cdc', COLUMNS('^_') FROM bronze_customers_cdc
    UNION ALL SELECT 'raw/merchants', COLUMNS('^_') FROM bronze_merchants
)
GROUP BY ALL
