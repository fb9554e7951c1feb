-- Lead times per country and month, read off the sorted list of each group.
SELECT country, order_month, n AS line_count, list_sum(days) / n AS mean_days,
       days[(n + 1) // 2] AS median_days, days[(95 * n + 99) // 100] AS p95_days,
       days[n] AS max_days, after_due_lines
FROM (
    SELECT country, date_trunc('month', order_date)::DATE AS order_month, count(*) AS n,
           list_sort(list((ship_date - order_date)::INT)) AS days,
           count(*) FILTER (ship_date > due_date) AS after_due_lines
    FROM $wide_facts
    WHERE ship_date >= order_date
    GROUP BY ALL
)
