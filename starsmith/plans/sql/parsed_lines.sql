-- Every delivered data line with its fields (null where empty) and, if it is bad, the reason.
WITH layouts (source_table, names, types) AS (
    VALUES
        ('crm_cust_info',
         'cst_id cst_key cst_firstname cst_lastname cst_marital_status cst_gndr cst_create_date',
         'bigint text text text text text date'),
        ('crm_prd_info',
         'prd_id prd_key prd_nm prd_cost prd_line prd_start_dt prd_end_dt',
         'bigint text text int text timestamp timestamp'),
        ('crm_sales_details',
         'sls_ord_num sls_prd_key sls_cust_id sls_order_dt sls_ship_dt sls_due_dt '
             || 'sls_sales sls_quantity sls_price',
         'text text bigint int int int int int int'),
        ('erp_cust_az12', 'cid bdate gen', 'text date text'),
        ('erp_loc_a101', 'cid cntry', 'text text'),
        ('erp_px_cat_g1v2', 'id cat subcat maintenance', 'text text text text')
),
lines AS (
    SELECT extract_lines.*, string_split(names, ' ') AS names, string_split(types, ' ') AS types,
           [nullif(field, '') FOR field IN
               string_split(if(line_text[-1] = chr(13), line_text[:-2], line_text), ',')] AS fields
    FROM extract_lines
    LEFT JOIN layouts USING (source_table)
    WHERE line_no != 1
),
cells AS (
    SELECT file_name, line_no, unnest(names) AS name, unnest(types) AS type,
           unnest(fields) AS field, generate_subscripts(fields, 1) AS place
    FROM lines
    WHERE len(fields) = len(names)
),
bad_cells AS (
    SELECT file_name, line_no, arg_min(name, place) AS bad_column
    FROM (
        SELECT *, regexp_full_match(field, '-?\d+') AS is_integer,
               regexp_full_match(field[:10], '\d{4}-\d\d-\d\d') AND field[:4] != '0000'
                   AND try_cast(field[:10] AS DATE) IS NOT NULL AS starts_with_day
        FROM cells
    )
    WHERE field IS NOT NULL AND NOT CASE type
        WHEN 'int' THEN is_integer AND try_cast(field AS INT) IS NOT NULL
        WHEN 'bigint' THEN is_integer AND try_cast(field AS BIGINT) IS NOT NULL
        WHEN 'date' THEN starts_with_day AND length(field) = 10
        WHEN 'timestamp' THEN starts_with_day AND field[12:13] < '24'
            AND regexp_full_match(field[11:], '( \d\d:[0-5]\d:[0-5]\d)?')
        ELSE true
    END
    GROUP BY ALL
)
SELECT * EXCLUDE (names, types), CASE
    WHEN names IS NULL THEN 'unknown_source'
    WHEN len(fields) IS DISTINCT FROM len(names) THEN 'field_count'
    WHEN bad_column IS NOT NULL THEN 'bad_value'
END AS reason
FROM lines
LEFT JOIN bad_cells USING (file_name, line_no)
