-- Raw names, keys and codes that start or end with a space.
SELECT table_name, column_name, text AS value,
       CASE WHEN text NOT LIKE '% ' THEN 'leading' WHEN text NOT LIKE ' %' THEN 'trailing'
            ELSE 'both' END AS side,
       count(*) AS row_count
FROM $raw_cells
WHERE ' ' IN (text[1], text[-1]) AND column_name IN (
    'cst_key', 'cst_firstname', 'cst_lastname', 'cst_gndr', 'prd_nm', 'sls_ord_num',
    'cat', 'subcat', 'maintenance'
)
GROUP BY ALL
