-- Each change of the customer feed once, standardised.
WITH crm_cust_info AS (SELECT DISTINCT * FROM crm_cust_feed)
SELECT * FROM $standardized_customers
