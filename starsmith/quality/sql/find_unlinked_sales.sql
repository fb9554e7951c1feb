-- Raw lines whose product and customer certainly differ from all known ones.
SELECT * FROM crm_sales_details
WHERE sls_prd_key NOT IN (SELECT prd_key FROM $silver_products)
  AND sls_cust_id NOT IN (SELECT cst_id FROM $silver_customers)
