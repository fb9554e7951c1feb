-- The kinds of current product.
SELECT DISTINCT category, subcategory, product_line FROM $dim_products
