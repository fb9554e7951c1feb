-- Customers whose gender only the ERP knows.
SELECT cst_id, cst_key, gender FROM $customers_with_demographics
WHERE cst_gndr = 'n/a' AND gen != 'n/a'
