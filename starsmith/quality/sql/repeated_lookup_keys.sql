-- Keys that an ERP table repeats.
SELECT *, count(*) AS row_count
FROM (
    SELECT 'erp_cust_az12', cid FROM $silver_demographics
    UNION ALL SELECT 'erp_loc_a101', cid FROM $silver_locations
    UNION ALL SELECT 'erp_px_cat_g1v2', id FROM $silver_categories
) keys (table_name, key_value)
GROUP BY ALL
HAVING count(key_value) > 1
