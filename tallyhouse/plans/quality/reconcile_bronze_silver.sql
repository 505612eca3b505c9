-- uses: judged_files, valid_copies
WITH compared AS (
    SELECT
        _source_file,
        copy_no,
        (customer_id, merchant_id, amount, currency, channel, status, event_ts, device_os)
            AS content,
        first(content) OVER (PARTITION BY transaction_id ORDER BY copy_no) AS kept
    FROM valid_copies
)
SELECT
    _source_file,
    n_rows AS n_bronze,
    count(*) FILTER (copy_no = 1) AS n_silver,
    n_rejected AS n_quarantined,
    count(*) FILTER (copy_no > 1) AS n_duplicates,
    count(*) FILTER (content IS DISTINCT FROM kept) AS n_conflicting
FROM judged_files
LEFT JOIN compared USING (_source_file)
GROUP BY ALL
