-- Demographics ids that lose a prefix.
SELECT * EXCLUDE (table_name) FROM $altered_values
WHERE table_name = 'erp_cust_az12' AND column_name = 'cid'
