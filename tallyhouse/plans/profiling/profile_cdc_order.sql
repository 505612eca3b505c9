-- uses: readable_times
WITH steps AS (
    SELECT
        customer_id, seq, count(*) AS copies, min(instant) AS changed,
        lag(min(instant) IGNORE NULLS) OVER (PARTITION BY customer_id ORDER BY seq) AS previous
    FROM customer_feed
    LEFT JOIN readable_times ON spelling = changed_at
    WHERE customer_id IS NOT NULL AND seq IS NOT NULL
    GROUP BY customer_id, seq
)
SELECT
    customer_id,
    CAST(sum(copies) AS BIGINT) AS n_changes,
    count(*) AS n_seqs,
    min(seq) AS first_seq,
    max(seq) AS last_seq,
    count(*) FILTER (changed < previous) AS n_inversions
FROM steps
GROUP BY customer_id
