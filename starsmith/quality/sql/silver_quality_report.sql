-- The number of findings, or of distinct values, of each check on the cleansed tables.
WITH customers AS $silver_customers,
products AS $silver_products
SELECT *, if(check_no IN (3, 7, 13, 14, 16), NULL, result_rows = 0) AS passed
FROM (
    SELECT 1, 'crm_cust_info', count(*) - count(DISTINCT cst_id) FROM customers
    UNION ALL SELECT 2, 'crm_cust_info', count(*) FROM customers
        WHERE ' ' IN (cst_key[1], cst_key[-1])
    UNION ALL SELECT 3, 'crm_cust_info', count(DISTINCT cst_marital_status) FROM customers
    UNION ALL SELECT 4, 'crm_prd_info', count(*) FROM $check_primary_key
        WHERE table_name = 'crm_prd_info'
    UNION ALL SELECT 5, 'crm_prd_info', count(*) FROM products WHERE ' ' IN (prd_nm[1], prd_nm[-1])
    UNION ALL SELECT 6, 'crm_prd_info', count(*) FROM $check_non_negative WHERE layer = 'silver'
    UNION ALL SELECT 7, 'crm_prd_info', count(DISTINCT prd_line) FROM products
    UNION ALL SELECT 8, 'crm_prd_info', count(*) FROM $check_validity_range WHERE layer = 'silver'
    UNION ALL SELECT 9, 'crm_sales_details', count(*) FROM $check_int_dates
        WHERE column_name = 'sls_due_dt'
    UNION ALL SELECT 10, 'crm_sales_details', count(*) FROM $check_date_order
    UNION ALL SELECT 11, 'crm_sales_details', count(*) FROM $check_amount_rule
        WHERE layer = 'silver'
    UNION ALL SELECT 12, 'erp_cust_az12', count(*) FROM $check_date_bounds WHERE layer = 'silver'
    UNION ALL SELECT 13, 'erp_cust_az12', count(DISTINCT gen) FROM $silver_demographics
    UNION ALL SELECT 14, 'erp_loc_a101', count(DISTINCT cntry) FROM $silver_locations
    UNION ALL SELECT 15, 'erp_px_cat_g1v2', count(*) FROM $spaced_categories
    UNION ALL SELECT 16, 'erp_px_cat_g1v2', count(DISTINCT [maintenance]) FROM $silver_categories
) checks (check_no, table_name, result_rows)
