-- Customers whose number certainly differs from every id in the ERP.
SELECT * FROM $silver_customers
WHERE cst_key NOT IN (
    SELECT cid FROM $silver_demographics WHERE cid IS NOT NULL
    UNION SELECT cid FROM $silver_locations WHERE cid IS NOT NULL
)
