-- Integer dates and what they become.
SELECT * EXCLUDE (table_name) FROM $altered_values
WHERE column_name IN ('sls_order_dt', 'sls_ship_dt', 'sls_due_dt')
