-- uses: judged_files, valid_copies
WITH published AS (
    SELECT arg_min(_source_file, copy_no) AS origin
    FROM valid_copies JOIN judged_files USING (_source_file)
    WHERE NOT held
    GROUP BY transaction_id
)
SELECT *, (SELECT count(*) FROM published WHERE origin = _source_file) AS n_published
FROM judged_files
