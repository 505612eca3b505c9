-- uses: winning_changes
SELECT customer_id, full_name, phone, city, kyc_level, status, created_at, seq AS last_seq
FROM winning_changes
QUALIFY seq = max(seq) OVER (PARTITION BY customer_id) AND content IS NOT NULL
