-- The dated cleansed lines of known customers.
SELECT sls_cust_id AS customer_id, sls_order_dt AS day, sls_ord_num, sls_prd_key,
       coalesce(sls_sales, 0) AS amount
FROM $silver_sales
SEMI JOIN $silver_customers ON cst_id = sls_cust_id
WHERE sls_order_dt IS NOT NULL
