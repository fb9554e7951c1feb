-- The cleansed products with their load stamp.
SELECT *, TIMESTAMP '2026-01-01' AS dwh_create_date FROM $silver_products
