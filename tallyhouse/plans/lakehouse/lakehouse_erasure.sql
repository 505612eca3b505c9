-- uses: winning_changes, bronze_customers_cdc
WITH first_closed AS (
    SELECT customer_id FROM winning_changes GROUP BY ALL HAVING arg_max(content IS NULL, seq)
),
deciding AS (
    SELECT
        *,
        CASE
            WHEN op IS DISTINCT FROM 'DELETE'
            THEN [CAST(erased_first AS TEXT), full_name, phone, city, kyc_level, status, created_at]
        END AS content
    FROM (
        SELECT *, customer_id IN (FROM first_closed) AS erased_first FROM customer_feed
        UNION ALL BY NAME
        SELECT *, false AS erased_first FROM bronze_customers_cdc
    )
    WHERE customer_id IS NOT NULL AND seq IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, seq
        ORDER BY CASE op WHEN 'DELETE' THEN 0 WHEN 'UPDATE' THEN 1 ELSE 2 END, _ingested_at,
            erased_first DESC, changed_at NULLS FIRST, full_name NULLS FIRST, phone NULLS FIRST,
            city NULLS FIRST, kyc_level NULLS FIRST, status NULLS FIRST, created_at NULLS FIRST
    )
),
turning AS (
    SELECT *, erased_first OR arg_max(content IS NULL, seq) OVER (PARTITION BY customer_id) AS erased
    FROM deciding
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY customer_id ORDER BY seq)
)
SELECT
    customer_id,
    CASE WHEN NOT erased THEN full_name END AS full_name,
    CASE WHEN NOT erased THEN phone END AS phone,
    city, kyc_level, status, created_at,
    seq AS __start_at,
    lead(seq) OVER (PARTITION BY customer_id ORDER BY seq) AS __end_at,
    erased
FROM turning
QUALIFY content IS NOT NULL
