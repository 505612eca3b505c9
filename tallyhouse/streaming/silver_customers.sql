-- uses: winning_changes
SELECT
    customer_id, full_name, phone, city, kyc_level, status, created_at,
    seq AS __start_at,
    lead(seq) OVER (PARTITION BY customer_id ORDER BY seq) AS __end_at
FROM winning_changes
WHERE outcome IN ('opened_version', 'closed_account')
QUALIFY outcome = 'opened_version'
