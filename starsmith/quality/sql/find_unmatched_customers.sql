-- Demographics whose id certainly differs from every customer number.
SELECT * FROM $demographics_by_customer_number
WHERE cid NOT IN (SELECT cst_key FROM $silver_customers)
