-- uses: landed_lines, ingested_files
SELECT
    folder, _source_file AS file_name, n_lines, n_blank,
    coalesce(n_rows, 0) AS n_bronze,
    coalesce(n_rescued, 0) AS n_rescued,
    CASE n_bronze WHEN n_lines - n_blank THEN 'ok' WHEN 0 THEN 'missing' ELSE 'mismatch' END
        AS verdict
FROM (
    SELECT folder, _source_file, count(*) AS n_lines, count(*) FILTER (is_blank) AS n_blank
    FROM landed_lines
    GROUP BY ALL
)
LEFT JOIN (
    FROM ingested_files WHERE _ingested_at < TIMESTAMPTZ '2026-01-11 00:00:00+00'
) USING (folder, _source_file)
