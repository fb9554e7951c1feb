-- Product versions whose number certainly differs from every sold one.
SELECT * FROM $silver_products WHERE prd_key NOT IN (SELECT sls_prd_key FROM crm_sales_details)
