-- Names that are trimmed.
SELECT * EXCLUDE (table_name) FROM $altered_values
WHERE column_name IN ('cst_firstname', 'cst_lastname')
