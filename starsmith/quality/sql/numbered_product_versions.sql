-- All cleansed versions, numbered by start.
SELECT row_number() OVER (
    ORDER BY prd_start_dt NULLS FIRST, prd_key NULLS FIRST, prd_id NULLS FIRST, cat_id NULLS FIRST,
             prd_nm NULLS FIRST, prd_cost, prd_line, prd_end_dt NULLS FIRST
) AS version_key, *
FROM $silver_products
