-- Known products' yearly revenue against the year before.
WITH years AS (
    SELECT sls_prd_key AS product_number, year(sls_order_dt)::INT AS order_year,
           coalesce(sum(sls_sales), 0)::BIGINT AS revenue
    FROM $silver_sales
    SEMI JOIN $silver_products ON prd_key = sls_prd_key
    WHERE sls_order_dt IS NOT NULL
    GROUP BY ALL
)
SELECT y.*, earlier.revenue AS previous_revenue,
       ['down', 'flat', 'up'][sign(y.revenue - earlier.revenue) + 2] AS trend,
       sum(y.revenue) OVER product / count(*) OVER product AS mean_revenue
FROM years y
LEFT JOIN years earlier
    ON earlier.product_number = y.product_number AND earlier.order_year = y.order_year - 1
WINDOW product AS (PARTITION BY y.product_number)
