-- The customers after the feed.
WITH deciding AS (
    SELECT DISTINCT ON (cst_id) * FROM $customer_changes
    WHERE cst_id IS NOT NULL
    ORDER BY changed_at DESC, change_id DESC
)
SELECT *, NULL AS last_change_id FROM $silver_customers ANTI JOIN deciding USING (cst_id)
UNION ALL
SELECT COLUMNS('^cst_'), change_id FROM deciding WHERE change_type != 'D'
