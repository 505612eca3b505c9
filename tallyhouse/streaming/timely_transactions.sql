-- The Silver payments that were ingested at most 96 hours after they were made.
-- uses: valid_copies
SELECT * EXCLUDE (copy_no)
FROM valid_copies
WHERE copy_no = 1 AND epoch_us(_ingested_at) - epoch_us(event_ts) <= 96 * 3600000000
