-- Keys that only one side of a link has.
WITH customers AS $silver_customers,
products AS $silver_products,
keys (link, side, key_value) AS (
    SELECT 'category', 'left', cat_id FROM products
    UNION ALL SELECT 'category', 'right', id FROM erp_px_cat_g1v2
    UNION ALL SELECT 'product', 'left', sls_prd_key FROM crm_sales_details
    UNION ALL SELECT 'product', 'right', prd_key FROM products
    UNION ALL SELECT 'customer', 'left', sls_cust_id::TEXT FROM crm_sales_details
    UNION ALL SELECT 'customer', 'right', cst_id::TEXT FROM customers
    UNION ALL SELECT 'demographics', 'left', cst_key FROM customers
    UNION ALL SELECT 'demographics', 'right', cid FROM $silver_demographics
    UNION ALL SELECT 'location', 'left', cst_key FROM customers
    UNION ALL SELECT 'location', 'right', cid FROM $silver_locations
)
SELECT link, key_value, min(side) AS side, count(*) AS row_count
FROM keys
WHERE key_value IS NOT NULL
GROUP BY link, key_value
HAVING count(DISTINCT keys.side) = 1
