-- The daily figures over the ingested and the landed payments together.
-- with: payment_rows = all_payment_rows
-- uses: gold_daily_kpis
SELECT * FROM gold_daily_kpis
