-- uses: customer_periods
SELECT
    month_start, attribute_name, from_value, to_value,
    count(*) AS n_transitions,
    count(DISTINCT customer_id) AS n_customers
FROM (
    SELECT
        now.customer_id,
        CAST(date_trunc('month', timezone('UTC', now.valid_from)) AS DATE) AS month_start,
        unnest(['city', 'kyc_level']) AS attribute_name,
        unnest([was.city, was.kyc_level]) AS from_value,
        unnest([now.city, now.kyc_level]) AS to_value
    FROM customer_periods AS was
    JOIN customer_periods AS now
        ON was.customer_id = now.customer_id AND was.__end_at = now.__start_at
)
WHERE from_value IS DISTINCT FROM to_value
GROUP BY ALL
