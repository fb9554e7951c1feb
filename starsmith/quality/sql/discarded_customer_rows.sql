-- Raw customer records that are not kept, with the reason.
WITH records AS $ranked_customer_records
SELECT dropped.* EXCLUDE (place), CASE
    WHEN dropped.cst_id IS NULL THEN 'null_id'
    WHEN dropped.cst_create_date IS DISTINCT FROM kept.cst_create_date THEN 'superseded'
    WHEN (dropped.cst_key, dropped.cst_firstname, dropped.cst_lastname,
          dropped.cst_marital_status, dropped.cst_gndr)
        IS DISTINCT FROM
         (kept.cst_key, kept.cst_firstname, kept.cst_lastname,
          kept.cst_marital_status, kept.cst_gndr) THEN 'tie'
    ELSE 'copy'
END AS reason
FROM records dropped
LEFT JOIN records kept ON kept.cst_id = dropped.cst_id AND kept.place = 1
WHERE dropped.place > 1 OR dropped.cst_id IS NULL
