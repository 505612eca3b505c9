-- uses: payment_rows
SELECT
    status,
    count(*) AS n_rows,
    coalesce(status IN ('SUCCESS', 'FAILED', 'PENDING'), false) AS is_expected
FROM payment_rows
GROUP BY status
