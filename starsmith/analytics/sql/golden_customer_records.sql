-- Each identity cluster with the newest usable value of every field, and all its sales.
WITH clusters AS $customer_identity_clusters,
purchases AS (
    SELECT cluster_id, count(DISTINCT sls_ord_num) AS order_count, sum(sls_sales) AS revenue
    FROM $silver_sales JOIN clusters ON cst_id = sls_cust_id
    GROUP BY ALL
),
candidates AS (
    SELECT *, dense_rank() OVER (ORDER BY create_date NULLS FIRST, customer_id) AS age
    FROM $dim_customers JOIN clusters ON cst_id = customer_id
)
SELECT cluster_id, cluster_size,
       last(customer_number ORDER BY age, customer_number)
           FILTER (customer_number NOT IN ('', 'n/a')) AS customer_number,
       last(first_name ORDER BY age, first_name) FILTER (first_name NOT IN ('', 'n/a')) AS first_name,
       last(last_name ORDER BY age, last_name) FILTER (last_name NOT IN ('', 'n/a')) AS last_name,
       last(country ORDER BY age, country) FILTER (country NOT IN ('', 'n/a')) AS country,
       last(marital_status ORDER BY age) FILTER (marital_status != 'n/a') AS marital_status,
       last(gender ORDER BY age, gender) FILTER (gender != 'n/a') AS gender,
       last(birthdate ORDER BY age, birthdate) FILTER (birthdate IS NOT NULL) AS birthdate,
       coalesce(max(order_count), 0) AS order_count, coalesce(max(revenue), 0)::BIGINT AS revenue
FROM candidates LEFT JOIN purchases USING (cluster_id)
GROUP BY cluster_id, cluster_size
