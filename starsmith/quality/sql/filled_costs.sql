-- Costs that are filled in.
SELECT * EXCLUDE (table_name) FROM $altered_values
WHERE column_name = 'prd_cost'
