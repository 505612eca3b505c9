-- The Silver payments with the derived values that many statements need.
-- uses: silver_transactions
SELECT
    *,
    CAST(timezone('UTC', event_ts) AS DATE) AS event_date,
    epoch_us(event_ts) AS event_us,
    epoch_us(_ingested_at) - epoch_us(event_ts) AS lag_us,
    CASE WHEN status = 'SUCCESS' THEN amount END AS paid
FROM silver_transactions
