-- Each change of the sales feed once, cleansed.
WITH crm_sales_details AS (SELECT DISTINCT * FROM crm_sales_feed)
SELECT * FROM $silver_sales
