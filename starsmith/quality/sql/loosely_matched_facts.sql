-- Facts matched to products regardless of case and trailing spaces.
SELECT order_number, product_key, customer_key, order_date, ship_date, due_date, sales_amount,
       quantity, price
FROM $sales_under_business_names lines
LEFT JOIN $dim_products products
    ON upper(rtrim(products.product_number, ' ')) = upper(rtrim(lines.product_number, ' '))
LEFT JOIN $dim_customers USING (customer_id)
