-- The customer dimension without its surrogate key, whose values only Spark can compute.
-- uses: winning_changes, readable_times
WITH boundaries AS (
    SELECT
        *,
        max(coalesce(instant, _ingested_at)) OVER (PARTITION BY customer_id ORDER BY seq)
            AS valid_from
    FROM winning_changes
    LEFT JOIN readable_times ON spelling = changed_at
    WHERE outcome IN ('opened_version', 'closed_account')
)
SELECT
    customer_id, full_name, phone, city, kyc_level, status, created_at,
    seq AS __start_at,
    lead(seq) OVER account AS __end_at,
    valid_from,
    lead(valid_from) OVER account AS valid_to,
    __end_at IS NULL AS is_current
FROM boundaries
WINDOW account AS (PARTITION BY customer_id ORDER BY seq)
QUALIFY outcome = 'opened_version'
