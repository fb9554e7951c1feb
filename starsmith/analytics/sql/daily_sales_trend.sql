-- Each product's daily revenue with trailing sums.
SELECT *,
       sum(revenue) OVER (timeline RANGE INTERVAL 6 DAYS PRECEDING)::BIGINT AS revenue_7d,
       sum(revenue) OVER (timeline RANGE INTERVAL 27 DAYS PRECEDING)::BIGINT AS revenue_28d,
       sum(revenue) OVER (PARTITION BY product_number, year(order_date) ORDER BY order_date)::BIGINT
           AS revenue_ytd
FROM (
    SELECT sls_prd_key AS product_number, sls_order_dt AS order_date,
           coalesce(sum(sls_sales), 0)::BIGINT AS revenue
    FROM $silver_sales
    WHERE sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL
    GROUP BY ALL
)
WINDOW timeline AS (PARTITION BY product_number ORDER BY order_date)
