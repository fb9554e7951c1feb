-- Category rows with an outer space in any of their labels.
SELECT * FROM erp_px_cat_g1v2
WHERE list_bool_or([' ' IN (label[1], label[-1]) FOR label IN [cat, subcat, maintenance]])
