-- uses: classified_rows
SELECT
    to_timestamp((epoch_us(_ingested_at) // 21600000000 - back) * 21600) AS period_start,
    count(*) AS n_rows,
    count(*) FILTER (rejection_reasons <> '') AS n_rejected,
    count(*) FILTER (transaction_id IS NULL) AS n_malformed,
    count(*) FILTER (rejection_reasons = '' AND lag_us >= 86400000000) AS n_late,
    100 * n_rejected > 3 * n_rows AS alarm
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM classified_rows)
GROUP BY period_start
