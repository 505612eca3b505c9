-- uses: matched_payments
WITH probed AS (
    SELECT
        *,
        date_key BETWEEN 20251201 AND 20251207 AS in_week,
        unnest([
            'all',
            CASE WHEN in_week THEN 'week' END,
            CASE WHEN merchant_id = 'M-00002' THEN 'merchant' END,
            CASE WHEN merchant_id = 'M-00001' AND in_week THEN 'merchant_week' END
        ]) AS probe
    FROM matched_payments
)
SELECT
    probe, currency,
    count(*) AS n_rows,
    count(customer_start_at) AS n_matched,
    CAST(sum(amount) AS DECIMAL(22, 2)) AS total_amount
FROM probed
WHERE probe IS NOT NULL
GROUP BY probe, currency
