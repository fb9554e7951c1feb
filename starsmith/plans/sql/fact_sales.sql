-- Order lines with the surrogate keys of their product and customer.
SELECT order_number, product_key, customer_key, order_date, ship_date, due_date, sales_amount,
       quantity, price
FROM $wide_facts
