-- uses: payment_rows
SELECT
    transaction_id, amount, currency, _source_file,
    CASE WHEN amount IS NULL THEN 'missing' WHEN amount LIKE '%,%' THEN 'comma' END AS problem
FROM payment_rows
WHERE problem IS NOT NULL
