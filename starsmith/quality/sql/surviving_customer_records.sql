-- The raw record that is kept for each customer.
SELECT * EXCLUDE (place) FROM $ranked_customer_records WHERE place = 1 AND cst_id IS NOT NULL
