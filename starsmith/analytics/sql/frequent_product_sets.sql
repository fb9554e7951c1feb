-- Sets of products in at least twenty orders, grown one product at a time.
WITH RECURSIVE contents AS $order_contents,
occurrences (basket, products) AS (
    SELECT basket, [item] FROM contents
    UNION ALL
    SELECT basket, list_append(products, item)
    FROM occurrences
    JOIN contents USING (basket)
    WHERE item > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, item) >= 20
)
SELECT products, len(products)::INT AS set_size, count(*) AS order_count
FROM occurrences
WHERE len(products) >= 2
GROUP BY products
