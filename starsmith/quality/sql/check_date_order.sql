-- Cleansed lines whose order date is not their earliest date.
SELECT * FROM $silver_sales WHERE sls_order_dt > least(sls_ship_dt, sls_due_dt)
