-- Product versions without a cost of at least zero.
SELECT layer, prd_id, prd_key, prd_cost
FROM $products_in_both_layers
WHERE (prd_cost >= 0) IS NOT TRUE
