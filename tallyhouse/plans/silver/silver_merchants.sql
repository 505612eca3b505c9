-- uses: merchant_rows
SELECT merchant_id, merchant_name, category, city, onboarded_at
FROM merchant_rows
QUALIFY 1 = row_number() OVER (
    PARTITION BY merchant_id
    ORDER BY _ingested_at DESC, _source_file DESC, merchant_name DESC NULLS LAST,
        category DESC NULLS LAST, city DESC NULLS LAST, onboarded_at DESC NULLS LAST
)
