-- Each payment file's rejected rows, and whether they are more than a tenth.
-- uses: classified_rows
SELECT
    _source_file,
    count(*) AS n_rows,
    count(*) FILTER (rejection_reasons <> '') AS n_rejected,
    10 * n_rejected > n_rows AS held
FROM classified_rows
GROUP BY _source_file
