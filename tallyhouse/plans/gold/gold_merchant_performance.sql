-- uses: lifetime_figures, silver_merchants
SELECT
    figures.* EXCLUDE (customer_id),
    coalesce(merchant.merchant_name, 'Marchand inconnu') AS merchant_name,
    category, city, onboarded_at,
    merchant.merchant_name IS NOT NULL AS is_known_merchant
FROM lifetime_figures AS figures
LEFT JOIN silver_merchants AS merchant USING (merchant_id)
WHERE customer_id IS NULL
