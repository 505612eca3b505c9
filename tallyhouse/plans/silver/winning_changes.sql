-- The change that counts for each customer and seq, with what it does to the history.
-- uses: change_rows
WITH winners AS (
    SELECT
        *,
        CASE
            WHEN op IS DISTINCT FROM 'DELETE'
            THEN [full_name, phone, city, kyc_level, status, created_at]
        END AS content
    FROM change_rows
    WHERE customer_id IS NOT NULL AND seq IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, seq
        ORDER BY CASE op WHEN 'DELETE' THEN 0 WHEN 'UPDATE' THEN 1 ELSE 2 END, _ingested_at,
            changed_at NULLS FIRST, full_name NULLS FIRST, phone NULLS FIRST, city NULLS FIRST,
            kyc_level NULLS FIRST, status NULLS FIRST, created_at NULLS FIRST
    )
)
SELECT
    *,
    CASE
        WHEN content IS NULL AND previous IS NULL THEN 'idle_delete'
        WHEN content IS NULL THEN 'closed_account'
        WHEN content IS DISTINCT FROM previous THEN 'opened_version'
        ELSE 'unchanged'
    END AS outcome
FROM (SELECT *, lag(content) OVER (PARTITION BY customer_id ORDER BY seq) AS previous FROM winners)
