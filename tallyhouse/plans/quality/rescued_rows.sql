WITH feeds AS (
    SELECT
        'transaction_feed' AS feed, 'transaction_id' AS id_name, transaction_id AS id, COLUMNS('^_')
    FROM transaction_feed
    UNION ALL SELECT 'customer_feed', 'customer_id', customer_id, COLUMNS('^_') FROM customer_feed
    UNION ALL SELECT 'merchant_feed', 'merchant_id', merchant_id, COLUMNS('^_') FROM merchant_feed
),
damaged AS (
    SELECT
        feed, _source_file, _rescued_data,
        regexp_extract_all(_rescued_data, '"' || id_name || '" *: *"([^"]*)"', 1)[1] AS salvaged_id
    FROM feeds
    WHERE _rescued_data IS NOT NULL
)
SELECT *, EXISTS (
    FROM feeds WHERE feeds.feed = damaged.feed AND id = salvaged_id AND feeds._rescued_data IS NULL
) AS seen_intact
FROM damaged
