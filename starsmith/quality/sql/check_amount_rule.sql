-- Combinations of amount, quantity and price that break the sales rule.
SELECT layer, sls_sales, sls_quantity, sls_price, count(*) AS line_count
FROM (
    SELECT 'bronze' AS layer, sls_sales, sls_quantity, sls_price FROM crm_sales_details
    UNION ALL SELECT 'silver', sls_sales, sls_quantity, sls_price FROM $silver_sales
)
WHERE (
    sls_sales = sls_quantity::HUGEINT * sls_price
    AND 0 NOT IN (sls_sales, sls_quantity, sls_price)
    AND (layer = 'bronze' OR least(sls_sales, sls_quantity, sls_price) > 0)
) IS NOT TRUE
GROUP BY ALL
