-- Every value that cleansing alters, as text, with the number of rows that hold it.
WITH kept AS (
    SELECT *, raw FROM $ranked_customer_records raw WHERE place = 1 AND cst_id IS NOT NULL
),
lines AS (SELECT *, raw FROM crm_sales_details raw),
people AS (SELECT *, raw FROM erp_cust_az12 raw),
places AS (SELECT *, raw FROM erp_loc_a101 raw),
records (table_name, record) AS (
    WITH crm_cust_info AS (FROM kept), crm_sales_details AS (FROM lines),
         erp_cust_az12 AS (FROM people), erp_loc_a101 AS (FROM places)
    SELECT 'crm_cust_info', to_json(t) FROM $standardized_customers t
    UNION ALL SELECT 'crm_prd_info', to_json(t) FROM $products_before_and_after t
    UNION ALL SELECT 'crm_sales_details', to_json(t) FROM $silver_sales t
    UNION ALL SELECT 'erp_cust_az12', to_json(t) FROM $silver_demographics t
    UNION ALL SELECT 'erp_loc_a101', to_json(t) FROM $silver_locations t
)
SELECT table_name, column_name, record -> 'raw' ->> column_name AS raw_value,
       record ->> column_name AS cleansed_value, count(*) AS row_count
FROM (SELECT *, unnest(json_keys(record -> 'raw')) AS column_name FROM records)
WHERE raw_value IS DISTINCT FROM cleansed_value
GROUP BY ALL
