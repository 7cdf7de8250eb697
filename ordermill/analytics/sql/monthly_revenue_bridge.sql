WITH spending AS (
    SELECT customer_id, order_month, sum(line_total) AS spent,
           order_month = min(order_month) OVER (PARTITION BY customer_id) AS is_first
    FROM ${valid_lines_table}
    GROUP BY customer_id, order_month
),
month_before AS (
    SELECT customer_id, CAST(order_month + INTERVAL 1 MONTH AS DATE) AS order_month, spent AS had
    FROM spending
)
SELECT order_month,
       CAST(coalesce(sum(had), 0) AS DOUBLE) AS previous_revenue,
       CAST(sum(if(is_first, spent, 0)) AS DOUBLE) AS from_new,
       CAST(sum(if(had IS NULL AND NOT is_first, spent, 0)) AS DOUBLE) AS from_returning,
       CAST(sum(if(spent > had, spent - had, 0)) AS DOUBLE) AS from_growing,
       CAST(sum(if(spent < had, spent - had, 0)) AS DOUBLE) AS from_shrinking,
       CAST(sum(if(spent IS NULL, -had, 0)) AS DOUBLE) AS from_lapsed,
       CAST(coalesce(sum(spent), 0) AS DOUBLE) AS revenue
FROM spending
FULL JOIN month_before USING (customer_id, order_month)
GROUP BY order_month
