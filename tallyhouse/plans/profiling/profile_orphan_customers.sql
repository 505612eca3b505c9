-- uses: payment_rows, change_rows
SELECT *, coalesce(customer_id IN (SELECT customer_id FROM change_rows), false) AS has_other_changes
FROM (SELECT customer_id, count(*) AS n_rows FROM payment_rows GROUP BY customer_id)
ANTI JOIN (FROM change_rows WHERE op = 'INSERT') USING (customer_id)
