-- The activity of each cohort of first-time buyers by month.
WITH purchases AS $customer_purchases,
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT customer_id, date_trunc('month', min(day))::DATE AS cohort_month
        FROM purchases
        GROUP BY customer_id
    )
)
SELECT cohort_month, date_diff('month', cohort_month, day)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size, sum(amount)::BIGINT AS revenue,
       active_customers / cohort_size AS retention
FROM purchases
JOIN cohorts USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
