-- Recency, frequency and money scores from each customer's rank.
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT customer_id, (DATE '2026-01-01' - max(day))::INT AS recency_days,
           count(DISTINCT sls_ord_num) AS order_count, sum(amount)::BIGINT AS revenue
    FROM $customer_purchases
    WHERE day < DATE '2026-01-01'
    GROUP BY ALL
)
