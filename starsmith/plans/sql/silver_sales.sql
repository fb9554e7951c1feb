-- Every order line with real dates and repaired money. Further columns pass through.
SELECT * EXCLUDE (expected) REPLACE (
    if(sls_order_dt >= 10000000, try_strptime(sls_order_dt::TEXT, '%Y%m%d')::DATE, NULL)
        AS sls_order_dt,
    if(sls_ship_dt >= 10000000, try_strptime(sls_ship_dt::TEXT, '%Y%m%d')::DATE, NULL)
        AS sls_ship_dt,
    if(sls_due_dt >= 10000000, try_strptime(sls_due_dt::TEXT, '%Y%m%d')::DATE, NULL)
        AS sls_due_dt,
    if(sls_sales > 0 AND sls_sales = coalesce(expected, sls_sales), sls_sales, expected)
        AS sls_sales,
    if(sls_price > 0, sls_price, sls_sales::BIGINT // nullif(sls_quantity, 0)) AS sls_price
)
FROM (SELECT *, sls_quantity * abs(sls_price::BIGINT) AS expected FROM crm_sales_details)
