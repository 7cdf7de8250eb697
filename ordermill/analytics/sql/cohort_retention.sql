WITH members AS (
    SELECT customer_id, CAST(date_trunc('month', registration_date) AS DATE) AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM customers
),
activity AS (
    SELECT cohort_month,
           CAST(date_diff('month', cohort_month, order_month) AS INTEGER) AS month_offset,
           cohort_size, count(DISTINCT customer_id) AS active_customers, sum(line_total) AS amount
    FROM ${valid_lines_table}
    JOIN members USING (customer_id)
    WHERE order_month >= cohort_month
    GROUP BY ALL
)
SELECT * EXCLUDE amount, active_customers / cohort_size AS active_share,
       CAST(amount AS DOUBLE) AS revenue,
       sum(amount) OVER (PARTITION BY cohort_month ORDER BY month_offset) / cohort_size
           AS cumulative_value
FROM activity
