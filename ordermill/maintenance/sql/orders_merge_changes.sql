SELECT order_id, customer_id, order_date, status, change_id AS last_change_id
FROM order_changes
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
    AND change_type <> 'delete'
UNION ALL
SELECT *, NULL FROM main.shop_orders ANTI JOIN order_changes USING (order_id)
