-- The product history of the extract and the delivered versions taken together.
WITH all_versions AS (
    SELECT * FROM crm_prd_info
    UNION ALL
    SELECT fields[1]::BIGINT, fields[2], fields[3], fields[4]::INT, fields[5],
           fields[6]::TIMESTAMP, fields[7]::TIMESTAMP
    FROM $parsed_lines
    WHERE source_table = 'crm_prd_info' AND reason IS NULL
)
SELECT * FROM (WITH crm_prd_info AS (FROM all_versions) SELECT * FROM $silver_products)
