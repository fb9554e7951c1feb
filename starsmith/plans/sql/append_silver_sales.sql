-- The cleansed extract and the cleansed delivery, each with its load time.
SELECT *, TIMESTAMP '2026-01-01' AS dwh_create_date FROM $silver_sales
UNION ALL
SELECT *, TIMESTAMP '2026-04-01' FROM (
    WITH crm_sales_details AS (SELECT * EXCLUDE (file_name, line_no) FROM $ingest_sales_csv)
    SELECT * FROM $silver_sales
)
