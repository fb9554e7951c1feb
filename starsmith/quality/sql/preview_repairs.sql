-- Faulty raw money values beside their repairs.
SELECT DISTINCT old_sls_sales, sls_quantity, old_sls_price, sls_sales, sls_price
FROM $sales_before_and_after
WHERE (old_sls_sales = nullif(sls_quantity::BIGINT * old_sls_price, 0)) IS NOT TRUE
