-- Customers matched to the ERP regardless of case and trailing spaces.
SELECT * FROM (
    SELECT cst_id, cst_key, cst_firstname, cst_lastname, cntry, cst_marital_status,
           coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a'), bdate, cst_create_date
    FROM (SELECT *, upper(rtrim(cst_key, ' ')) AS loose FROM $silver_customers)
    LEFT JOIN (SELECT *, upper(rtrim(cid, ' ')) AS loose FROM $silver_demographics) USING (loose)
    LEFT JOIN (SELECT *, upper(rtrim(cid, ' ')) AS loose FROM $silver_locations) USING (loose)
) members (
    customer_id, customer_number, first_name, last_name, country, marital_status, gender, birthdate,
    create_date
)
