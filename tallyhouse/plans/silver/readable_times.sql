-- Each readable spelling of a time in the feeds, with the instant that it stands for.
-- uses: payment_rows, change_rows, merchant_rows
SELECT
    spelling,
    try_cast(
        part.day || ' ' || coalesce(nullif(part.clock, ''), '00:00:00')
        || left(coalesce(part.fraction, ''), 7) || coalesce(nullif(part.zone, ''), 'Z')
        AS TIMESTAMPTZ
    ) AS instant
FROM (
    SELECT
        spelling,
        regexp_extract(
            spelling,
            '^[[:space:]]*(\d{4}-\d\d-\d\d)'
            || '(?:[T ]((?:[01]\d|2[0-3]):\d\d:\d\d)(\.\d+)?(Z|[+-]\d\d:\d\d)?)?[[:space:]]*$',
            ['day', 'clock', 'fraction', 'zone']
        ) AS part
    FROM (
        SELECT event_ts AS spelling FROM payment_rows
        UNION SELECT changed_at FROM change_rows
        UNION SELECT onboarded_at FROM merchant_rows
    )
)
WHERE part.day >= '0001'
