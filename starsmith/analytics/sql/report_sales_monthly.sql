-- Monthly sales with running total and comparisons.
WITH months AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month,
           count(DISTINCT order_number) AS order_count,
           count(DISTINCT customer_key) AS customer_count,
           coalesce(sum(quantity), 0)::BIGINT AS quantity,
           coalesce(sum(sales_amount), 0)::BIGINT AS revenue
    FROM $fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, sum(m.revenue) OVER (ORDER BY m.order_month)::BIGINT AS running_revenue,
       last_month.revenue AS previous_month_revenue, last_year.revenue AS previous_year_revenue,
       if(last_year.revenue > 0, (m.revenue - last_year.revenue) / last_year.revenue, NULL)
           AS yearly_growth
FROM months m
LEFT JOIN months last_month ON last_month.order_month + INTERVAL 1 MONTH = m.order_month
LEFT JOIN months last_year ON last_year.order_month + INTERVAL 1 YEAR = m.order_month
