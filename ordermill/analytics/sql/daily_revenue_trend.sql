WITH days AS (
    SELECT category, order_date, sum(line_total) AS amount FROM ${valid_lines} GROUP BY ALL
),
history AS (
    SELECT category, days.order_date, days.order_date - past.order_date AS age, past.amount
    FROM days
    JOIN days AS past USING (category)
)
SELECT category, order_date, CAST(sum(amount) FILTER (age = 0) AS DOUBLE) AS revenue,
       CAST(sum(amount) FILTER (age BETWEEN 0 AND 6) AS DOUBLE) AS revenue_7d,
       CAST(sum(amount) FILTER (age BETWEEN 0 AND 27) AS DOUBLE) AS revenue_28d,
       CAST(sum(amount) FILTER (age = 364) AS DOUBLE) AS revenue_year_ago
FROM history
GROUP BY ALL
