-- Codes and their labels.
SELECT * EXCLUDE (table_name) FROM $altered_values
WHERE column_name IN ('cst_marital_status', 'cst_gndr', 'prd_line')
