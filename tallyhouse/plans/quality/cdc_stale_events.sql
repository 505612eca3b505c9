-- uses: change_rows, silver_customers
SELECT
    customer_id, seq, op, _source_file,
    max(seq) OVER (
        PARTITION BY customer_id ORDER BY _ingested_at, _source_file
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
    ) AS newest_seq,
    EXISTS (
        FROM silver_customers
        WHERE silver_customers.customer_id = change_rows.customer_id AND __start_at = seq
    ) AS opens_version
FROM change_rows
WHERE customer_id IS NOT NULL AND seq IS NOT NULL
QUALIFY newest_seq > seq
