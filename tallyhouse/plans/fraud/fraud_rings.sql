-- uses: fraud_burst
WITH RECURSIVE links AS (
    SELECT customer_id, merchant_id FROM fraud_burst GROUP BY ALL HAVING count(*) >= 3
),
reached AS (
    SELECT merchant_id, min(customer_id) AS origin FROM links GROUP BY ALL
    UNION
    SELECT onward.merchant_id, origin
    FROM reached JOIN links USING (merchant_id) JOIN links AS onward USING (customer_id)
),
members AS (
    SELECT DISTINCT
        unnest(['customer', 'merchant']) AS member_type,
        unnest([customer_id, merchant_id]) AS member_id,
        ring_id
    FROM links
    JOIN (SELECT merchant_id, min(origin) AS ring_id FROM reached GROUP BY ALL) USING (merchant_id)
)
SELECT
    *,
    count(*) FILTER (member_type = 'customer') OVER (PARTITION BY ring_id) AS n_customers,
    count(*) FILTER (member_type = 'merchant') OVER (PARTITION BY ring_id) AS n_merchants
FROM members
