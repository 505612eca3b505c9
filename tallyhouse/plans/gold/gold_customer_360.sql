-- uses: lifetime_figures, silver_customers
SELECT
    customer_id, currency, full_name, phone, city, kyc_level, status, created_at,
    figures.* EXCLUDE (merchant_id, customer_id, currency)
FROM silver_customers
LEFT JOIN lifetime_figures AS figures USING (customer_id)
WHERE __end_at IS NULL
