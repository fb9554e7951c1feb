-- Raw customer records with an id.
SELECT * FROM crm_cust_info WHERE cst_id IS NOT NULL
