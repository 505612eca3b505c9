-- uses: classified_rows
SELECT
    transaction_id, _source_file, amount_clean, event_ts_clean,
    transaction_id IS NULL AS is_malformed,
    rejection_reasons
FROM classified_rows
