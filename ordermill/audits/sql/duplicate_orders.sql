WITH contents AS (
    SELECT order_id, customer_id, order_date, count(*) AS line_count,
           list_sort(list([product_id, quantity])) AS lines
    FROM shop_orders
    JOIN order_items USING (order_id)
    WHERE status <> 'cancelled'
    GROUP BY ALL
)
SELECT order_id,
       min(order_id) OVER (PARTITION BY customer_id, order_date, lines) AS original_order_id,
       customer_id, order_date, line_count
FROM contents
QUALIFY order_id > original_order_id
