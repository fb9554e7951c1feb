-- Unknown sold keys, compared with every known number of about their length.
WITH spellings AS (
    SELECT *, translate(trim(key, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        AS folded
    FROM (
        SELECT key, count(*) FILTER (NOT is_known) AS line_count, bool_or(is_known) AS is_known
        FROM (
            SELECT sls_prd_key AS key, false AS is_known FROM crm_sales_details
            UNION ALL SELECT prd_key, true FROM $silver_products
        )
        WHERE key IS NOT NULL
        GROUP BY key
    )
),
near AS (
    SELECT sold.key, known.key AS number, (sold.folded != known.folded)::INT AS distance
    FROM (FROM spellings WHERE NOT is_known) sold
    JOIN (FROM spellings WHERE is_known) known
        ON abs(length(sold.folded) - length(known.folded)) <= 1
    WHERE list_bool_or([
        left(sold.folded, i) = left(known.folded, i) AND (
            sold.folded[i + 2:] IN (known.folded[i + 2:], known.folded[i + 1:])
            OR sold.folded[i + 1:] = known.folded[i + 2:]
        )
        FOR i IN range(length(sold.folded) + 1)
    ])
    QUALIFY distance = min(distance) OVER (PARTITION BY sold.key)
)
SELECT key AS sls_prd_key, line_count, distance, count(number) AS candidate_count,
       min(number) AS suggested_number
FROM spellings
LEFT JOIN near USING (key)
WHERE NOT is_known
GROUP BY ALL
