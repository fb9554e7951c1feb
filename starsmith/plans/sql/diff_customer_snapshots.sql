-- The customers that the feed adds, removes or changes.
SELECT cst_id, change_kind, if(change_kind = 'changed', differing, NULL) AS changed_columns
FROM (
    SELECT coalesce(a.cst_id, b.cst_id) AS cst_id,
           CASE WHEN a.cst_id IS NULL THEN 'added' WHEN b.cst_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change_kind,
           concat_ws(
               ',',
               if(a.cst_key IS DISTINCT FROM b.cst_key, 'cst_key', NULL),
               if(a.cst_firstname IS DISTINCT FROM b.cst_firstname, 'cst_firstname', NULL),
               if(a.cst_lastname IS DISTINCT FROM b.cst_lastname, 'cst_lastname', NULL),
               if(a.cst_marital_status != b.cst_marital_status, 'cst_marital_status', NULL),
               if(a.cst_gndr != b.cst_gndr, 'cst_gndr', NULL),
               if(a.cst_create_date IS DISTINCT FROM b.cst_create_date, 'cst_create_date', NULL)
           ) AS differing
    FROM $silver_customers a
    FULL JOIN $upsert_customers b ON a.cst_id = b.cst_id
)
WHERE change_kind != 'changed' OR differing != ''
