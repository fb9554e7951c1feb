-- Order and product pairs with several raw lines.
SELECT sls_ord_num, sls_prd_key, count(*) AS duplicate_count, count(DISTINCT line) AS distinct_rows
FROM crm_sales_details line
GROUP BY ALL
HAVING duplicate_count > 1
