-- Start times and their dates.
SELECT * EXCLUDE (table_name) FROM $altered_values
WHERE column_name = 'prd_start_dt'
