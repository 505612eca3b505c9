-- Per currency, the median of the log amounts and their median distance from it.
-- uses: payments
SELECT currency AS norm_currency, log_median, median(abs(ln(amount) - log_median)) AS log_deviation
FROM (
    SELECT currency, amount, median(ln(amount)) OVER (PARTITION BY currency) AS log_median
    FROM payments
    WHERE status = 'SUCCESS'
)
GROUP BY ALL
