-- uses: ingested_files
SELECT
    folder,
    _source_file AS file_name,
    CASE WHEN _ingested_at < TIMESTAMPTZ '2026-01-08 00:00:00+00' THEN 1 ELSE 2 END AS run_no,
    n_rows,
    n_rescued
FROM ingested_files
