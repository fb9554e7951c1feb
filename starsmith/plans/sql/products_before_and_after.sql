-- Every product version, standardised and ending the day before its successor, with its raw row.
SELECT
    prd_id,
    translate(prd_key[:5], '-', '_') AS cat_id,
    prd_key[7:] AS prd_key,
    prd_nm,
    coalesce(prd_cost, 0) AS prd_cost,
    coalesce(
        MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'}[line_code], 'n/a'
    ) AS prd_line,
    start_day AS prd_start_dt,
    next_start_day - 1 AS prd_end_dt,
    raw
FROM (
    SELECT *, raw, upper(trim(prd_line, ' ')) AS line_code, prd_start_dt::DATE AS start_day,
           lead(prd_start_dt::DATE) OVER succession AS next_start_day
    FROM crm_prd_info raw
    WINDOW succession AS (
        PARTITION BY prd_key
        ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST,
                 prd_cost NULLS FIRST, prd_line NULLS FIRST
    )
)
