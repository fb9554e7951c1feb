-- Customers that at least one ERP table lacks.
SELECT *, NOT EXISTS (FROM $silver_demographics WHERE cid = cst_key) AS missing_demographics,
       NOT EXISTS (FROM $silver_locations WHERE cid = cst_key) AS missing_location
FROM $silver_customers
WHERE missing_demographics OR missing_location
