-- uses: gold_merchant_performance
SELECT
    category, currency,
    CAST(row_number() OVER ranked AS INTEGER) AS merchant_rank,
    merchant_id, merchant_name, revenue,
    CAST(revenue AS DOUBLE) / sum(revenue) OVER market AS market_share,
    CAST(sum(revenue) OVER ranked AS DOUBLE) / sum(revenue) OVER market AS cumulative_share
FROM gold_merchant_performance
WHERE revenue IS NOT NULL
WINDOW market AS (PARTITION BY category, currency),
    ranked AS (PARTITION BY category, currency ORDER BY revenue DESC, merchant_id)
QUALIFY merchant_rank <= 10
