WITH numbered AS (
    SELECT order_id, row_number() OVER (ORDER BY order_date, order_id) AS new_order_id
    FROM shop_orders
)
SELECT item_id, order_id, row_number() OVER (ORDER BY new_order_id, item_id) AS new_item_id,
       new_order_id
FROM order_items
JOIN numbered USING (order_id)
