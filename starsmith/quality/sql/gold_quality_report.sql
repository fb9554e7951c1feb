-- The size of each gold table and the number of findings of its check.
SELECT *, result_rows = 0 AS passed
FROM (
    SELECT 1, 'dim_customers', count(*), count(*) - count(DISTINCT customer_key) FROM $dim_customers
    UNION ALL
    SELECT 2, 'dim_products', count(*), count(*) - count(DISTINCT product_key) FROM $dim_products
    UNION ALL
    SELECT 3, 'fact_sales', count(*), count(*) - count(product_key + customer_key) FROM $fact_sales
) checks (check_no, table_name, table_rows, result_rows)
