-- Raw product keys and their product numbers.
SELECT * EXCLUDE (table_name) FROM $altered_values
WHERE column_name = 'prd_key'
