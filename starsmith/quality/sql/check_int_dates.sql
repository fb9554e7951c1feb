-- Raw integer dates outside the plausible range.
SELECT sls_ord_num, sls_prd_key, column_name, nullif(value, 0) AS bad_value
FROM (
    UNPIVOT crm_sales_details ON sls_order_dt, sls_ship_dt, sls_due_dt
    INTO NAME column_name VALUE value
)
WHERE value NOT BETWEEN 19000101 AND 20500101
