-- The size of every bronze and silver table.
SELECT unnest(['bronze.', 'silver.']) || table_name AS table_name,
       unnest([rows_read, rows_stored]) AS row_count
FROM $load_silver
