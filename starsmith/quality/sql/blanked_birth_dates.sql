-- Birth dates that are blanked.
SELECT * EXCLUDE (table_name) FROM $altered_values
WHERE column_name = 'bdate'
