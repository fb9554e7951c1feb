-- The monthly product summary after the feed, with the months that it touched.
WITH deciding AS $deciding_sales_changes,
touched AS (
    SELECT sls_order_dt FROM $silver_sales SEMI JOIN deciding USING (sls_ord_num, sls_prd_key)
    UNION
    SELECT sls_order_dt FROM deciding WHERE change_type != 'D'
),
summary AS (
    SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, sls_prd_key,
           count(*) AS line_count, count(DISTINCT sls_cust_id) AS customer_count,
           coalesce(sum(sls_sales), 0)::BIGINT AS revenue
    FROM $merge_sales_changes
    GROUP BY ALL
)
SELECT *, EXISTS (
    FROM touched WHERE date_trunc('month', sls_order_dt)::DATE IS NOT DISTINCT FROM order_month
) AS refreshed
FROM summary
