-- The four offers to Silver are numbered 2 to 5: per run the direct one, then the replay.
-- with: payment_rows = offered_rows
-- uses: classified_rows, bronze_merchants
WITH announced AS (
    SELECT merchant_id, min(run) AS known_from
    FROM (
        SELECT merchant_id, 1 AS run FROM merchant_feed
        UNION ALL SELECT merchant_id, 2 FROM bronze_merchants
    )
    GROUP BY ALL
),
judged AS (
    SELECT
        *,
        10 * count(*) FILTER (NOT repaired AND rejection_reasons <> '') OVER delivery
            > count(*) FILTER (NOT repaired) OVER delivery AS held,
        CASE
            WHEN rejection_reasons <> '' OR amount LIKE '%,%' OR known_from IS NULL THEN NULL
            WHEN repaired THEN 2 * greatest(run, known_from) + 1
            WHEN known_from <= run THEN 2 * run
        END AS offer
    FROM classified_rows LEFT JOIN announced USING (merchant_id)
    WINDOW delivery AS (PARTITION BY _source_file, run)
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY offer NULLS LAST) = 1
),
placed AS (
    SELECT
        *,
        NOT held AND offer IS NOT NULL AND 1 = row_number() OVER (
            PARTITION BY transaction_id
            ORDER BY held, offer NULLS LAST, _ingested_at, _source_file, customer_id, merchant_id,
                amount_clean, currency NULLS FIRST, channel NULLS FIRST, status, event_ts_clean
        ) AS inserted
    FROM judged
)
SELECT
    _source_file,
    count(*) AS n_bronze,
    count(*) FILTER (held) AS n_held,
    count(*) FILTER (NOT held AND offer IS NULL) AS n_quarantined,
    count(*) FILTER (inserted AND NOT repaired) AS n_published,
    count(*) FILTER (inserted AND repaired) AS n_released,
    count(offer) FILTER (NOT held AND NOT inserted) AS n_duplicates,
    CAST(
        sum(amount_clean) FILTER (inserted AND status = 'SUCCESS' AND currency = 'EUR')
        AS DECIMAL(22, 2)
    ) AS revenue_eur
FROM placed
GROUP BY ALL
