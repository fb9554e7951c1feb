-- Categories whose id certainly differs from every product's.
SELECT * FROM $silver_categories WHERE id NOT IN (SELECT cat_id FROM $silver_products)
