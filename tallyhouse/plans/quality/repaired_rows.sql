-- The raw payments with status and amount respelled, which leaves valid rows as they are.
SELECT * REPLACE (
    translate(trim(status, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        AS status,
    CASE
        WHEN regexp_matches(amount, '\.[^,]*$') THEN regexp_replace(amount, '[ ,]', '', 'g')
        ELSE replace(amount, ' ', '')
    END AS amount
)
FROM transaction_feed
