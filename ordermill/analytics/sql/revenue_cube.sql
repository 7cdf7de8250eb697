SELECT ['month_category', 'month', 'category', 'total'][grouping(order_month, category) + 1]
           AS grain,
       order_month, category, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS buyer_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(line_total) AS DOUBLE) AS total_revenue
FROM ${valid_lines_table}
GROUP BY CUBE (order_month, category)
HAVING count(*) > 0
