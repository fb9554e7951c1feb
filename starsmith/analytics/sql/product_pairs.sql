-- Pairs of products in at least three orders.
WITH contents AS (SELECT *, count(*) OVER (PARTITION BY item) AS n FROM $order_contents)
SELECT a.item AS product_a, b.item AS product_b, count(*) AS pair_orders,
       a.n AS orders_a, b.n AS orders_b,
       count(*) / a.n AS confidence_ab, count(*) / b.n AS confidence_ba,
       count(*) * (SELECT count(DISTINCT basket) FROM contents) / (a.n * b.n) AS lift
FROM contents a
JOIN contents b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.n, b.n
HAVING pair_orders >= 3
