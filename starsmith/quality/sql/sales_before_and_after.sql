-- Cleansed lines that also carry their raw amount and price.
WITH delivered AS (
    SELECT *, sls_sales AS old_sls_sales, sls_price AS old_sls_price FROM crm_sales_details
)
SELECT * FROM (WITH crm_sales_details AS (FROM delivered) SELECT * FROM $silver_sales)
