-- uses: payments, amount_norms
SELECT
    transaction_id, customer_id, currency, amount,
    (ln(amount) - log_median) / (1.4826 * log_deviation) AS robust_z
FROM payments
JOIN amount_norms ON norm_currency IS NOT DISTINCT FROM currency
WHERE paid > 2000 AND log_deviation > 0 AND robust_z > 4
