-- uses: silver_customers
WITH RECURSIVE held AS (
    SELECT DISTINCT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS number
    FROM silver_customers
    WHERE length(number) >= 8
),
reached AS (
    SELECT customer_id, customer_id AS origin FROM silver_customers
    UNION
    SELECT other.customer_id, origin
    FROM reached JOIN held USING (customer_id) JOIN held AS other USING (number)
    WHERE origin < other.customer_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL)
