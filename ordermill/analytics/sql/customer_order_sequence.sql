WITH sales AS (
    SELECT order_id, customer_id, order_date, sum(line_total) AS amount
    FROM ${valid_lines}
    GROUP BY ALL
)
SELECT order_id, customer_id, order_date, CAST(amount AS DOUBLE) AS order_value,
       row_number() OVER history AS order_number,
       CAST(order_date - lag(order_date) OVER history AS INTEGER) AS days_since_previous,
       CAST(sum(amount) OVER history AS DOUBLE) AS running_revenue,
       running_revenue / order_number AS running_avg_order_value
FROM sales
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id)
