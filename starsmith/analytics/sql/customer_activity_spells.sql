-- Each customer's purchase days, cut at silences of more than 90 days.
WITH days AS (
    SELECT customer_id, day, sum(amount) AS amount,
           day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS silence
    FROM $customer_purchases
    GROUP BY customer_id, day
),
spells AS (
    SELECT customer_id, spell_no, min(day) AS first_date, max(day) AS last_date,
           count(*) AS purchase_days, sum(amount)::BIGINT AS revenue
    FROM (
        SELECT *, sum(if(silence <= 90, 0, 1)) OVER (PARTITION BY customer_id ORDER BY day)::INT
            AS spell_no
        FROM days
    )
    GROUP BY ALL
)
SELECT *, (first_date - lag(last_date) OVER (PARTITION BY customer_id ORDER BY spell_no))::INT
    AS gap_days
FROM spells
