-- Each customer's purchases as of the load day.
SELECT customer_key, customer_id, country,
       (2026 - year(birthdate) - (dayofyear(birthdate) > 1)::INT)::INT AS age,
       count(DISTINCT order_number) AS order_count, count(DISTINCT product_key) AS product_count,
       coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(sales_amount), 0)::BIGINT AS revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       (DATE '2026-01-01' - last_order_date)::INT AS recency_days,
       revenue / nullif(order_count, 0) AS avg_order_value
FROM $dim_customers
LEFT JOIN $fact_sales USING (customer_key)
GROUP BY customer_key, customer_id, country, birthdate
