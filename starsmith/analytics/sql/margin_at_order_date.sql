-- Margins with each line costed by the version whose validity covers its order date.
WITH versions AS $silver_products,
costed AS (
    SELECT *, (
        SELECT prd_cost FROM versions
        WHERE prd_key = sls_prd_key
          AND sls_order_dt BETWEEN prd_start_dt AND coalesce(prd_end_dt, DATE 'infinity')
        ORDER BY prd_start_dt DESC, prd_cost DESC
        LIMIT 1
    ) AS unit_cost
    FROM $silver_sales
    WHERE sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL
)
SELECT sls_prd_key AS product_number, year(sls_order_dt)::INT AS order_year, count(*) AS line_count,
       count(*) - count(unit_cost) AS uncosted_lines,
       coalesce(sum(sls_sales), 0)::BIGINT AS revenue,
       coalesce(sum(sls_quantity::BIGINT * unit_cost), 0)::BIGINT AS cost,
       coalesce(sum(sls_sales) FILTER (unit_cost IS NOT NULL), 0)::BIGINT - cost AS margin
FROM costed
GROUP BY product_number, order_year
