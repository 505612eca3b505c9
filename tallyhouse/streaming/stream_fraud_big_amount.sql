-- uses: landed_transactions, silver_transactions, amount_norms
SELECT
    transaction_id, customer_id, currency, amount,
    (ln(amount) - log_median) / (1.4826 * log_deviation) AS robust_z,
    _source_file
FROM landed_transactions
JOIN amount_norms ON norm_currency IS NOT DISTINCT FROM currency
WHERE status = 'SUCCESS' AND amount > 2000 AND log_deviation > 0 AND robust_z > 4
    AND transaction_id NOT IN (SELECT transaction_id FROM silver_transactions)
