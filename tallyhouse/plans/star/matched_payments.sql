-- The facts without the surrogate key, but with the attributes of what they point to.
-- uses: payments, customer_periods, dim_merchant
SELECT
    payments.*,
    CAST(strftime(event_date, '%Y%m%d') AS INTEGER) AS date_key,
    __start_at AS customer_start_at,
    CASE
        WHEN __start_at IS NOT NULL THEN 'exact'
        WHEN first_valid IS NULL THEN 'unknown_customer'
        WHEN event_ts < first_valid THEN 'before_first'
        ELSE 'after_close'
    END AS version_match,
    coalesce(dim_merchant.merchant_id, 'M-UNKNOWN') AS dim_merchant_id,
    customer_periods.city,
    kyc_level,
    category
FROM payments
LEFT JOIN (
    SELECT customer_id, min(valid_from) AS first_valid FROM customer_periods GROUP BY ALL
) USING (customer_id)
LEFT JOIN dim_merchant USING (merchant_id)
LEFT JOIN customer_periods
    ON customer_periods.customer_id = payments.customer_id
    AND valid_from <= event_ts
    AND event_ts < coalesce(valid_to, 'infinity')
