-- What the payment feed holds per day of ingestion, however it is divided into files.
SELECT
    CAST(timezone('UTC', _ingested_at) AS DATE) AS ingest_date,
    count(*) AS n_rows,
    count(DISTINCT _source_file) AS n_source_files,
    count(_rescued_data) AS n_rescued
FROM transaction_feed
GROUP BY ingest_date
