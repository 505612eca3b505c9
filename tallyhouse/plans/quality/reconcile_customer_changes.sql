-- uses: winning_changes
WITH outcomes AS (
    SELECT _ingested_at, outcome FROM winning_changes
    UNION ALL
    SELECT
        _ingested_at,
        CASE
            WHEN customer_id IS NULL THEN 'no_key'
            WHEN seq IS NULL THEN 'no_seq'
            ELSE 'lost_tie'
        END
    FROM (
        SELECT customer_id, seq, _ingested_at FROM customer_feed
        EXCEPT ALL SELECT customer_id, seq, _ingested_at FROM winning_changes
    )
)
SELECT CAST(timezone('UTC', _ingested_at) AS DATE) AS ingest_date, outcome, count(*) AS n_changes
FROM outcomes
GROUP BY ALL
