-- Business keys with several dimension rows, and the raw lines that name them.
WITH members (dimension, business_key) AS (
    SELECT 'customers', customer_id::TEXT FROM $dim_customers
    UNION ALL SELECT 'products', product_number FROM $dim_products
),
mentions (kind, mentioned) AS (
    SELECT 'customers', sls_cust_id::TEXT FROM crm_sales_details
    UNION ALL SELECT 'products', sls_prd_key FROM crm_sales_details
)
SELECT dimension, business_key, count(*) AS row_count,
       (SELECT count(*) FROM mentions WHERE kind = dimension AND mentioned = business_key)
           AS sales_lines
FROM members
GROUP BY dimension, business_key
HAVING row_count > 1
