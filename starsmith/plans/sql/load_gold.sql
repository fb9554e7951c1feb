-- What a successful gold load reports for each table.
SELECT 'dim_customers' AS table_name, 'loaded' AS status, count(*) AS row_count FROM $dim_customers
UNION ALL SELECT 'dim_products', 'loaded', count(*) FROM $dim_products
UNION ALL SELECT 'fact_sales', 'loaded', count(*) FROM $fact_sales
