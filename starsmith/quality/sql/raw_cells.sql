-- Every value of the six extracts as text. A column of an empty table has one row, not `present`.
WITH records (table_name, record, present) AS (
    SELECT 'crm_cust_info', to_json(t), true FROM crm_cust_info t
    UNION ALL SELECT 'crm_prd_info', to_json(t), true FROM crm_prd_info t
    UNION ALL SELECT 'crm_sales_details', to_json(t), true FROM crm_sales_details t
    UNION ALL SELECT 'erp_cust_az12', to_json(t), true FROM erp_cust_az12 t
    UNION ALL SELECT 'erp_loc_a101', to_json(t), true FROM erp_loc_a101 t
    UNION ALL SELECT 'erp_px_cat_g1v2', to_json(t), true FROM erp_px_cat_g1v2 t
)
SELECT table_name, column_name, present, record ->> column_name AS text,
       data_type = 'VARCHAR' AS is_text,
       if(data_type IN ('INTEGER', 'BIGINT'), try_cast(text AS BIGINT), NULL) AS number
FROM information_schema.columns
LEFT JOIN records USING (table_name)
WHERE table_name IN (
    'crm_cust_info', 'crm_prd_info', 'crm_sales_details',
    'erp_cust_az12', 'erp_loc_a101', 'erp_px_cat_g1v2'
)
