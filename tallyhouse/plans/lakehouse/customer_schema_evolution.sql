-- A change's added values are a list in order of name: '=' and the text, or '' for null.
-- uses: landed_fields
WITH added AS (
    SELECT coalesce(list(DISTINCT field_name ORDER BY field_name), []) AS names
    FROM landed_fields
    WHERE folder = 'raw/customers_cdc'
        AND regexp_full_match(field_name, '[a-z][a-z0-9_]*')
        AND field_name NOT IN (
            'customer_id', 'op', 'seq', 'changed_at', 'full_name', 'phone', 'city', 'kyc_level',
            'status', 'created_at', 'currency', 'nb_transactions', 'nb_success', 'nb_failed',
            'revenue', 'avg_basket', 'failure_rate', 'first_transaction_at', 'last_transaction_at'
        )
),
sent AS (
    SELECT
        customer_id, op, seq, changed_at, _ingested_at, NULL AS doc,
        [full_name, phone, city, kyc_level, status, created_at] AS agreed
    FROM customer_feed
    UNION ALL
    SELECT
        doc ->> 'customer_id', doc ->> 'op',
        CASE WHEN json_type(doc, 'seq') LIKE '%BIGINT' THEN try_cast(doc ->> 'seq' AS BIGINT) END,
        doc ->> 'changed_at', _ingested_at, doc,
        doc ->> ['full_name', 'phone', 'city', 'kyc_level', 'status', 'created_at']
    FROM landed_lines
    WHERE folder = 'raw/customers_cdc'
),
deciding AS (
    SELECT
        customer_id, seq, names,
        [coalesce('=' || text, '') FOR text IN agreed || [(doc ->> name) FOR name IN names]] AS texts,
        CASE WHEN op IS DISTINCT FROM 'DELETE' THEN texts END AS content
    FROM sent, added
    WHERE customer_id IS NOT NULL AND seq IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, seq
        ORDER BY CASE op WHEN 'DELETE' THEN 0 WHEN 'UPDATE' THEN 1 ELSE 2 END, _ingested_at,
            changed_at NULLS FIRST, texts
    )
),
versions AS (
    SELECT
        *,
        lead(seq) OVER (PARTITION BY customer_id ORDER BY seq) AS next_seq,
        first_value(content) OVER (PARTITION BY customer_id ORDER BY seq DESC) AS present,
        [place FOR place IN range(7, len(texts) + 1) IF texts[place] <> ''] AS filled
    FROM (
        FROM deciding
        QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY customer_id ORDER BY seq)
    )
    QUALIFY content IS NOT NULL
)
SELECT
    customer_id,
    seq AS __start_at,
    next_seq AS __end_at,
    names[place - 6] AS attribute_name,
    substr(content[place], 2) AS attribute_value,
    substr(nullif(present[place], ''), 2) AS gold_value
FROM (SELECT *, unnest(CASE WHEN filled = [] THEN [NULL] ELSE filled END) AS place FROM versions)
