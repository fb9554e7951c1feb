-- Birth dates outside each layer's plausible range.
SELECT layer, bdate, count(*) AS row_count
FROM (
    SELECT 'bronze' AS layer, bdate, DATE '1926-01-01' AS earliest FROM erp_cust_az12
    UNION ALL SELECT 'silver', bdate, DATE '1924-01-01' FROM $silver_demographics
)
WHERE bdate NOT BETWEEN earliest AND DATE '2026-01-01'
GROUP BY ALL
