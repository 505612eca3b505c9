-- uses: payment_rows, merchant_rows
SELECT merchant_id, count(*) AS n_rows
FROM payment_rows ANTI JOIN merchant_rows USING (merchant_id)
GROUP BY merchant_id
