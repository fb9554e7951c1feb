-- Cleansed lines with the rules that they break.
SELECT * FROM (
    SELECT *, concat_ws(
        ',',
        if(least(sls_sales, sls_quantity, sls_price) > 0 AND sls_sales = sls_quantity * sls_price,
           NULL, 'amount'),
        if(sls_cust_id IN (SELECT cst_id FROM $silver_customers), NULL, 'customer'),
        if(sls_order_dt > least(sls_ship_dt, sls_due_dt), 'date_order', NULL),
        if(sls_order_dt IS NULL, 'no_date', NULL),
        if(sls_prd_key IN (SELECT prd_key FROM $silver_products), NULL, 'product')
    ) AS reasons
    FROM $silver_sales
)
WHERE reasons != ''
