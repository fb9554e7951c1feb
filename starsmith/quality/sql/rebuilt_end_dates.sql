-- Each version's end according to the source and according to its successor.
SELECT prd_id, cat_id, prd_key, prd_start_dt, raw.prd_end_dt AS source_end_dt, prd_end_dt
FROM $products_before_and_after
