-- Location ids that lose dashes.
SELECT * EXCLUDE (table_name) FROM $altered_values
WHERE table_name = 'erp_loc_a101' AND column_name = 'cid'
