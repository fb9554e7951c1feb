-- The newest record of each customer id, standardised.
WITH kept AS (
    SELECT * EXCLUDE (place) FROM $ranked_customer_records WHERE place = 1 AND cst_id IS NOT NULL
)
SELECT * FROM (WITH crm_cust_info AS (FROM kept) SELECT * FROM $standardized_customers)
