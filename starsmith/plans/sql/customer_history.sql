-- Every state of every customer with its period of validity.
WITH events AS (
    SELECT *, if(
        change_type = 'D', 'deleted',
        to_json((cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
                 cst_create_date))::TEXT
    ) AS state
    FROM (SELECT * FROM $silver_customers UNION ALL BY NAME SELECT * FROM $customer_changes)
    WHERE cst_id IS NOT NULL
),
turns AS (
    SELECT * FROM events
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY cst_id ORDER BY changed_at NULLS FIRST, change_id)
),
periods AS (
    SELECT *, lead(changed_at) OVER (
        PARTITION BY cst_id ORDER BY changed_at NULLS FIRST, change_id
    ) AS valid_to
    FROM turns
)
SELECT cst_id,
       row_number() OVER (PARTITION BY cst_id ORDER BY changed_at NULLS FIRST, change_id)::INT
           AS version_no,
       cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date,
       changed_at AS valid_from, valid_to
FROM periods
WHERE state != 'deleted'
