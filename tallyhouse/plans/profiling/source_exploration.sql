-- with: payment_rows = all_payment_rows, change_rows = all_change_rows
-- with: merchant_rows = all_merchant_rows
-- uses: profile_duplicates, profile_bad_amounts, profile_future_ts, profile_unknown_merchants
-- uses: cdc_stale_events, profile_amounts, profile_status, profile_orphan_customers
-- uses: file_ts_overlap
SELECT
    (SELECT count(*) FROM payment_rows) AS n_lines,
    (SELECT count(*) FROM profile_duplicates) AS duplicate_ids,
    (SELECT count(*) FROM profile_bad_amounts) AS bad_amounts,
    (SELECT count(_rescued_data) FROM payment_rows) AS corrupt_lines,
    (SELECT count(*) FROM profile_future_ts WHERE kind = 'absurd') AS future_dates,
    (SELECT count(*) FROM profile_unknown_merchants) AS unknown_merchants,
    (SELECT min(_source_file) FROM payment_rows WHERE device_os IS NOT NULL) AS first_device_file,
    (SELECT count(*) FROM cdc_stale_events) AS stale_changes,
    (SELECT p75 FROM profile_amounts WHERE coverage = 'all') AS amount_p75,
    (SELECT max_amount FROM profile_amounts WHERE coverage = 'all') AS amount_max,
    (SELECT CAST(coalesce(sum(n_rows), 0) AS BIGINT) FROM profile_status WHERE NOT is_expected)
        AS bad_statuses,
    (SELECT count(*) FROM profile_orphan_customers) AS orphan_customers,
    (SELECT count(*) FROM file_ts_overlap WHERE overlaps_earlier) AS overlapping_files
