-- Sales for every subset of country, category and year.
SELECT grouping(country, category, order_year)::INT AS grouping_level,
       country, category, order_year, count(*) AS line_count,
       count(DISTINCT order_number) AS order_count, count(DISTINCT customer_key) AS customer_count,
       coalesce(sum(sales_amount), 0)::BIGINT AS revenue
FROM (SELECT *, year(order_date)::INT AS order_year FROM $wide_facts)
GROUP BY CUBE (country, category, order_year)
HAVING line_count > 0
