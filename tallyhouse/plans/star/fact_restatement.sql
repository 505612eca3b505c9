-- uses: restated_payments, matched_payments
SELECT
    transaction_id, was.customer_id, was.merchant_id,
    was.customer_start_at AS old_customer_start_at,
    now.customer_start_at AS new_customer_start_at,
    was.version_match AS old_version_match,
    now.version_match AS new_version_match,
    was.dim_merchant_id AS old_dim_merchant_id,
    now.dim_merchant_id AS new_dim_merchant_id
FROM matched_payments AS was
JOIN restated_payments AS now USING (transaction_id)
WHERE old_customer_start_at IS DISTINCT FROM new_customer_start_at
    OR old_version_match <> new_version_match
    OR old_dim_merchant_id <> new_dim_merchant_id
