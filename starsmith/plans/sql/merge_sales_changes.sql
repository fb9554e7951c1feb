-- The order lines after the feed.
WITH deciding AS $deciding_sales_changes
SELECT *, NULL AS last_change_id
FROM $silver_sales
ANTI JOIN deciding USING (sls_ord_num, sls_prd_key)
UNION ALL
SELECT COLUMNS('^sls_'), change_id FROM deciding WHERE change_type != 'D'
