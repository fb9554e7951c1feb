-- Cleansed lines that break the amount rule.
SELECT * EXCLUDE (reasons) FROM $quarantine_sales WHERE starts_with(reasons, 'amount')
ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST
