-- Product versions that start after their end.
SELECT layer, prd_id, prd_key, prd_start_dt::DATE AS start_date, prd_end_dt::DATE AS end_date
FROM $products_in_both_layers
WHERE prd_start_dt > prd_end_dt
