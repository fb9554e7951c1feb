-- The number of findings of each check on the raw extracts.
WITH spaced AS (
    SELECT column_name AS col, sum(row_count) AS n FROM $check_whitespace GROUP BY ALL
)
SELECT check_no, table_name, coalesce(findings, 0)::BIGINT AS result_rows, result_rows = 0 AS passed
FROM (
    SELECT 1, 'crm_cust_info', count(*) FROM $check_primary_key WHERE table_name = 'crm_cust_info'
    UNION ALL SELECT 2, 'crm_cust_info', sum(n) FROM spaced WHERE col = 'cst_firstname'
    UNION ALL SELECT 3, 'crm_cust_info', sum(n) FROM spaced WHERE col = 'cst_lastname'
    UNION ALL SELECT 4, 'crm_cust_info', sum(n) FROM spaced WHERE col = 'cst_gndr'
    UNION ALL SELECT 5, 'crm_sales_details', sum(n) FROM spaced WHERE col = 'sls_ord_num'
    UNION ALL SELECT 6, 'crm_sales_details', count(*) FROM $find_unlinked_sales
    UNION ALL SELECT 7, 'crm_sales_details', count(*) FROM $check_int_dates
        WHERE column_name = 'sls_order_dt'
    UNION ALL SELECT 8, 'crm_sales_details', count(*) FROM $check_amount_rule WHERE layer = 'bronze'
    UNION ALL SELECT 9, 'erp_cust_az12', count(*) FROM $find_unmatched_customers
    UNION ALL SELECT 10, 'erp_cust_az12', count(*) FROM $check_date_bounds WHERE layer = 'bronze'
    UNION ALL SELECT 11, 'erp_px_cat_g1v2', count(*) FROM $spaced_categories
) checks (check_no, table_name, findings)
