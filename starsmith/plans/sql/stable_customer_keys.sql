-- The key register after the extract (load 1) and the feed (load 2).
SELECT cst_id, row_number() OVER (ORDER BY first_load, cst_id) AS customer_key, first_load,
       renumbered_key IS NOT NULL AS is_active, renumbered_key
FROM (
    SELECT cst_id, min(load_no) AS first_load, max(place) AS renumbered_key
    FROM (
        SELECT cst_id, 1 AS load_no, NULL AS place FROM $silver_customers
        UNION ALL
        SELECT cst_id, 2, row_number() OVER (ORDER BY cst_id) FROM $upsert_customers
    )
    GROUP BY cst_id
)
