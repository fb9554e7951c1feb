-- Each customer with each of their demographics rows, and the gender that prevails.
SELECT * EXCLUDE (cid), coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS gender
FROM $silver_customers
LEFT JOIN $silver_demographics ON cid = cst_key
