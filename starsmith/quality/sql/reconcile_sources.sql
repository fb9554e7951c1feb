-- How often each combination of CRM and ERP gender occurs.
SELECT cst_gndr AS crm_gender, gen AS erp_gender, gender AS resolved_gender, count(*) AS pair_count
FROM $customers_with_demographics
GROUP BY ALL
