-- Country spellings that are replaced.
SELECT * EXCLUDE (table_name) FROM $altered_values
WHERE column_name = 'cntry'
