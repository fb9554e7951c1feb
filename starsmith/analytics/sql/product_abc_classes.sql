-- Known products by cumulative share of revenue.
SELECT product_number, revenue, position, so_far / everything AS cumulative_share,
       CASE WHEN (so_far - revenue) * 100 < everything * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < everything * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER ranking AS position, sum(revenue) OVER ranking AS so_far,
           sum(revenue) OVER () AS everything
    FROM (
        SELECT sls_prd_key AS product_number, sum(sls_sales)::BIGINT AS revenue
        FROM $silver_sales
        SEMI JOIN $silver_products ON prd_key = sls_prd_key
        GROUP BY ALL
        HAVING revenue > 0
    )
    WINDOW ranking AS (ORDER BY revenue DESC, product_number)
)
