-- The category lookup as it is.
SELECT * FROM erp_px_cat_g1v2
