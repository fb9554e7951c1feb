-- Every cleansed product version.
SELECT * EXCLUDE (raw) FROM $products_before_and_after
