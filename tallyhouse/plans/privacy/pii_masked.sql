-- uses: silver_customers
SELECT
    reader_role, customer_id, __start_at,
    CASE reader_role
        WHEN 'support' THEN left(full_name, 1) || '***'
        WHEN 'analyst' THEN sha256('demo-secret' || full_name)
        ELSE full_name
    END AS full_name,
    CASE
        WHEN reader_role = 'support' AND length(phone) <= 4 THEN repeat('*', length(phone))
        WHEN reader_role = 'support' THEN repeat('*', length(phone) - 4) || right(phone, 4)
        WHEN reader_role = 'analyst' THEN sha256('demo-secret' || phone)
        ELSE phone
    END AS phone,
    city, kyc_level, status
FROM (SELECT *, unnest(['compliance', 'support', 'analyst']) AS reader_role FROM silver_customers)
