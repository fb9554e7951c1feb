-- Each current product's sales.
SELECT product_key, product_number, category, subcategory,
       count(DISTINCT order_number) AS order_count, count(DISTINCT customer_key) AS customer_count,
       coalesce(sum(facts.quantity), 0)::BIGINT AS quantity,
       coalesce(sum(sales_amount), 0)::BIGINT AS revenue,
       min(order_date) AS first_sale_date, max(order_date) AS last_sale_date,
       if(sum(facts.quantity) > 0, revenue / sum(facts.quantity), NULL) AS avg_unit_price
FROM $dim_products
LEFT JOIN $fact_sales facts USING (product_key)
GROUP BY product_key, product_number, category, subcategory
