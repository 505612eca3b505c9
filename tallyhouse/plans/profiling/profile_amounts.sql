-- uses: payment_rows
WITH numbers AS (
    SELECT
        currency,
        try_cast(
            regexp_extract(
                amount, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1
            ) AS DOUBLE
        ) AS number
    FROM payment_rows
),
sorted AS (
    SELECT
        CASE grouping(currency) WHEN 1 THEN 'all' ELSE 'currency' END AS coverage,
        currency,
        count(*) AS n_amounts,
        list(number ORDER BY number) AS ascending
    FROM numbers
    WHERE isfinite(number)
    GROUP BY ROLLUP (currency)
)
SELECT
    coverage, currency, n_amounts,
    ascending[1] AS min_amount,
    ascending[CAST(ceil(0.25 * n_amounts) AS BIGINT)] AS p25,
    ascending[CAST(ceil(0.50 * n_amounts) AS BIGINT)] AS p50,
    ascending[CAST(ceil(0.75 * n_amounts) AS BIGINT)] AS p75,
    ascending[-1] AS max_amount
FROM sorted
