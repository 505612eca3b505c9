-- with: merchant_rows = all_merchant_rows
-- uses: silver_merchants
WITH earlier AS (
    SELECT merchant_id AS id, [merchant_name, category, city, onboarded_at] AS content
    FROM merchant_feed
    QUALIFY 1 = row_number() OVER (
        PARTITION BY merchant_id
        ORDER BY _ingested_at DESC, _source_file DESC, merchant_name DESC NULLS LAST,
            category DESC NULLS LAST, city DESC NULLS LAST, onboarded_at DESC NULLS LAST
    )
)
SELECT
    silver_merchants.*,
    CASE
        WHEN content IS NULL THEN 'inserted'
        WHEN content IS DISTINCT FROM [merchant_name, category, city, onboarded_at] THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM silver_merchants
LEFT JOIN earlier ON id IS NOT DISTINCT FROM merchant_id
