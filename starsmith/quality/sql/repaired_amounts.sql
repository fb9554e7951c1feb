-- Amounts that are repaired.
SELECT * EXCLUDE (table_name) FROM $altered_values
WHERE column_name = 'sls_sales'
