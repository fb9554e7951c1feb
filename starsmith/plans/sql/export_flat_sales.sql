-- The star as one wide table.
SELECT order_number, order_date, sales_amount, quantity, price, customer_number, first_name,
       last_name, country, gender, product_number, product_name, category, subcategory,
       product_line, cost, year(order_date)::INT AS order_year
FROM $wide_facts
