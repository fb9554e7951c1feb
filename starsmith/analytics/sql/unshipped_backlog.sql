-- Each day of activity against every span from order to shipment.
WITH spans AS (
    SELECT sls_order_dt AS ordered, sls_ship_dt AS shipped, count(*) AS n, sum(sls_sales) AS amount
    FROM $silver_sales
    WHERE sls_order_dt IS NOT NULL AND (sls_ship_dt < sls_order_dt) IS NOT TRUE
    GROUP BY ALL
),
days AS (SELECT DISTINCT unnest([ordered, shipped]) AS day FROM spans)
SELECT day AS backlog_date,
       coalesce(sum(n) FILTER (ordered = day), 0)::BIGINT AS ordered_lines,
       coalesce(sum(n) FILTER (shipped = day), 0)::BIGINT AS shipped_lines,
       coalesce(sum(n) FILTER (shipped > day OR shipped IS NULL), 0)::BIGINT AS open_lines,
       coalesce(sum(amount) FILTER (shipped > day OR shipped IS NULL), 0)::BIGINT AS open_amount
FROM days
JOIN spans ON ordered <= day
GROUP BY day
