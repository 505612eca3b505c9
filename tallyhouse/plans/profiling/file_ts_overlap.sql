-- uses: classified_rows
SELECT
    *,
    coalesce(
        first_event_at < max(last_event_at) OVER (
            ORDER BY _source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ),
        false
    ) AS overlaps_earlier
FROM (
    SELECT
        _source_file,
        min(event_ts) AS min_ts,
        max(event_ts) AS max_ts,
        min(event_ts_clean) FILTER (rejection_reasons = '') AS first_event_at,
        max(event_ts_clean) FILTER (rejection_reasons = '') AS last_event_at
    FROM classified_rows
    GROUP BY _source_file
)
