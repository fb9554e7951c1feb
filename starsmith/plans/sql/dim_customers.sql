-- Customers from all three sources, numbered by id.
SELECT row_number() OVER (
    ORDER BY customer_id, country NULLS FIRST, gender, birthdate NULLS FIRST
) AS customer_key, *
FROM (
    SELECT cst_id, cst_key, cst_firstname, cst_lastname, cntry, cst_marital_status, gender, bdate,
           cst_create_date
    FROM $customers_with_demographics
    LEFT JOIN $silver_locations ON cid = cst_key
) members (
    customer_id, customer_number, first_name, last_name, country, marital_status, gender, birthdate,
    create_date
)
