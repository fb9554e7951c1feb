-- Cleansed lines with business names and natural keys.
SELECT * EXCLUDE (product_number, customer_id), product_number, customer_id
FROM $silver_sales lines (
    order_number, product_number, customer_id, order_date, ship_date, due_date, sales_amount,
    quantity, price
)
