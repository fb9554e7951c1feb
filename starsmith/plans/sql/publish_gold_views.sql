-- Position, rows, nulls and distinct values of every column of the star.
WITH customers AS $dim_customers,
products AS $dim_products,
facts AS $fact_sales,
records AS (
    SELECT 'dim_customers' AS view_name, to_json(customers) AS record FROM customers
    UNION ALL SELECT 'dim_products', to_json(products) FROM products
    UNION ALL SELECT 'fact_sales', to_json(facts) FROM facts
),
layouts (view_name, names) AS (
    SELECT 'dim_customers', list(column_name) FROM (DESCRIBE FROM customers)
    UNION ALL SELECT 'dim_products', list(column_name) FROM (DESCRIBE FROM products)
    UNION ALL SELECT 'fact_sales', list(column_name) FROM (DESCRIBE FROM facts)
)
SELECT view_name, column_name, position::INT AS position, count(record) AS row_count,
       count(record) - count(record ->> column_name) AS null_count,
       count(DISTINCT record ->> column_name) AS distinct_count
FROM (
    SELECT view_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS position
    FROM layouts
)
LEFT JOIN records USING (view_name)
GROUP BY ALL
