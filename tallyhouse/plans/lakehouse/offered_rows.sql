-- Every raw payment, numbered, with its run: once as it was sent, and once repaired.
-- uses: bronze_transactions
WITH sent AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no
    FROM (
        SELECT *, 1 AS run FROM transaction_feed
        UNION ALL BY NAME
        SELECT *, 2 AS run FROM bronze_transactions
    )
)
SELECT *, false AS repaired FROM sent
UNION ALL
SELECT * REPLACE (
    translate(trim(status, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        AS status,
    CASE
        WHEN regexp_matches(amount, '\.[^,]*$') THEN regexp_replace(amount, '[ ,]', '', 'g')
        ELSE replace(amount, ' ', '')
    END AS amount
), true
FROM sent
