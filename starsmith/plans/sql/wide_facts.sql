-- Each cleansed line with every product row and customer row that it matches.
SELECT * EXCLUDE (sold_number, buyer_id)
FROM $silver_sales lines (
    order_number, sold_number, buyer_id, order_date, ship_date, due_date, sales_amount, quantity,
    price
)
LEFT JOIN $dim_products ON product_number = sold_number
LEFT JOIN $dim_customers ON customer_id = buyer_id
