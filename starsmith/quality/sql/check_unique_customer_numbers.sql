-- Customer numbers with several ids.
SELECT cst_key, count(cst_id) AS duplicate_count
FROM $silver_customers
WHERE cst_key IS NOT NULL
GROUP BY ALL
HAVING duplicate_count > 1
