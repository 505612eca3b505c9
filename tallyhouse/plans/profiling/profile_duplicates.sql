-- uses: payment_rows
SELECT
    transaction_id,
    count(*) AS n_rows,
    count(DISTINCT _source_file) AS n_files,
    count(DISTINCT [
        customer_id, merchant_id, amount, currency, channel, status, event_ts, device_os
    ]) AS n_contents,
    min(_ingested_at) AS first_ingested_at,
    max(_ingested_at) AS last_ingested_at
FROM payment_rows
GROUP BY transaction_id
HAVING n_rows > 1
