-- Sales by age at purchase, gender, marital status and product line.
SELECT *, line_count / sum(line_count) OVER (PARTITION BY age_decade, gender, marital_status)
    AS line_share
FROM (
    SELECT if(order_date >= birthdate, years // 10 * 10, NULL)::INT AS age_decade,
           gender, marital_status, product_line, count(DISTINCT customer_id) AS customer_count,
           count(*) AS line_count, coalesce(sum(sales_amount), 0)::BIGINT AS revenue
    FROM (
        SELECT *, year(order_date) - year(birthdate)
            - (strftime(order_date, '%m%d') < strftime(birthdate, '%m%d'))::INT AS years
        FROM $wide_facts
        WHERE customer_key IS NOT NULL
    )
    GROUP BY ALL
)
