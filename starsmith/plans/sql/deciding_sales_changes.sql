-- The last change of each order and product.
SELECT DISTINCT ON (sls_ord_num, sls_prd_key) *
FROM $sales_changes
WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
ORDER BY changed_at DESC, change_id DESC
