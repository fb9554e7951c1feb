-- Orders with more than one customer or order date among their lines.
SELECT sls_ord_num, count(*) AS line_count,
       count(DISTINCT sls_cust_id) AS customer_count, count(DISTINCT sls_order_dt) AS date_count,
       count(*) - count(sls_cust_id) AS lines_without_customer,
       count(*) - count(sls_order_dt) AS lines_without_date,
       if(customer_count = 1, any_value(sls_cust_id), NULL) AS agreed_customer,
       if(date_count = 1, any_value(sls_order_dt), NULL) AS agreed_date
FROM $silver_sales
WHERE sls_ord_num IS NOT NULL
GROUP BY sls_ord_num
HAVING count(DISTINCT (sls_cust_id, sls_order_dt)) > 1
