-- The values of the coded columns in bronze and silver.
WITH customers AS $silver_customers,
silver_cells (table_name, column_name, value) AS (
    SELECT 'crm_cust_info', 'cst_marital_status', cst_marital_status FROM customers
    UNION ALL SELECT 'crm_cust_info', 'cst_gndr', cst_gndr FROM customers
    UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line FROM $silver_products
    UNION ALL SELECT 'erp_cust_az12', 'gen', gen FROM $silver_demographics
    UNION ALL SELECT 'erp_loc_a101', 'cntry', cntry FROM $silver_locations
    UNION ALL SELECT 'erp_px_cat_g1v2', unnest(['cat', 'subcat', 'maintenance']),
                     unnest([cat, subcat, maintenance]) FROM $silver_categories
)
SELECT 'silver' AS layer, *, count(*) AS row_count FROM silver_cells GROUP BY ALL
UNION ALL
SELECT 'bronze', table_name, column_name, text, count(*)
FROM $raw_cells
WHERE present AND column_name IN (
    'cst_marital_status', 'cst_gndr', 'prd_line', 'gen', 'cntry', 'cat', 'subcat', 'maintenance'
)
GROUP BY ALL
