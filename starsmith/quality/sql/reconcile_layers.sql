-- Lines and revenue per month in each layer.
WITH lines AS (
    SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*) AS bronze_lines,
           coalesce(sum(old_sls_sales), 0)::BIGINT AS bronze_amount,
           coalesce(sum(sls_sales), 0)::BIGINT AS silver_amount,
           count(*) FILTER (
               old_sls_sales IS DISTINCT FROM sls_sales OR old_sls_price IS DISTINCT FROM sls_price
           ) AS repaired_lines
    FROM $sales_before_and_after
    GROUP BY ALL
),
facts AS (
    SELECT date_trunc('month', order_date)::DATE AS fact_month, count(*) AS gold_lines,
           coalesce(sum(sales_amount), 0)::BIGINT AS gold_amount,
           coalesce(sum(sales_amount) FILTER (product_key + customer_key IS NULL), 0)::BIGINT
               AS unlinked_amount
    FROM $fact_sales
    GROUP BY ALL
)
SELECT * EXCLUDE (fact_month) FROM lines JOIN facts ON order_month IS NOT DISTINCT FROM fact_month
