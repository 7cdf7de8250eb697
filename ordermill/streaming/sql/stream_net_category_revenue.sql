WITH shop_orders AS ${orders_merge_changes}
SELECT order_date, category, count(DISTINCT order_id) AS total_orders,
       CAST(sum(line_total) AS DOUBLE) AS net_revenue
FROM ${valid_lines}
WHERE order_date IS NOT NULL
GROUP BY ALL
