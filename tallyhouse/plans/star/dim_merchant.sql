-- uses: silver_merchants, readable_times
SELECT
    merchant_id, merchant_name, category, city, instant AS onboarded_at, false AS is_unknown_member
FROM silver_merchants
LEFT JOIN readable_times ON spelling = onboarded_at
WHERE merchant_id <> 'M-UNKNOWN'
UNION ALL
SELECT 'M-UNKNOWN', 'Marchand inconnu', NULL, NULL, NULL, true
