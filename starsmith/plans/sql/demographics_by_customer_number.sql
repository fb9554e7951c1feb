-- Raw demographics with one legacy prefix taken off the id.
SELECT * REPLACE (regexp_replace(cid, '^[Nn][Aa][Ss]', '') AS cid) FROM erp_cust_az12
