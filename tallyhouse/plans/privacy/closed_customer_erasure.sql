-- uses: silver_customers, winning_changes
SELECT * REPLACE (
    CASE WHEN NOT erased THEN full_name END AS full_name,
    CASE WHEN NOT erased THEN phone END AS phone
)
FROM silver_customers
JOIN (
    SELECT customer_id, arg_max(content IS NULL, seq) AS erased FROM winning_changes GROUP BY ALL
) USING (customer_id)
