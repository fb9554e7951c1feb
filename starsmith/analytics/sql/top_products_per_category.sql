-- The ten products with the most revenue in each country and category.
SELECT country, category,
       row_number() OVER (PARTITION BY country, category ORDER BY revenue DESC, product_number)::INT
           AS position,
       product_number, revenue
FROM (
    SELECT country, category, product_number, coalesce(sum(sales_amount), 0)::BIGINT AS revenue
    FROM $wide_facts
    WHERE product_key IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 10
