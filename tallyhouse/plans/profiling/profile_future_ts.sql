-- uses: classified_rows
SELECT
    transaction_id, event_ts, _source_file,
    -lag_us / 1e6 AS seconds_ahead,
    CASE
        WHEN event_ts_clean >= TIMESTAMPTZ '2099-01-01 00:00:00+00' THEN 'absurd'
        WHEN lag_us < -86400000000 THEN 'future'
        ELSE 'skew'
    END AS kind
FROM classified_rows
WHERE lag_us < 0
