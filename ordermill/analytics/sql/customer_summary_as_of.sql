WITH happened AS (FROM order_changes WHERE changed_at <= TIMESTAMP '2025-01-15'),
shop_orders AS (
    SELECT order_id, customer_id, order_date, status
    FROM happened
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
        AND change_type <> 'delete'
    UNION ALL
    FROM main.shop_orders
    ANTI JOIN happened USING (order_id)
    ANTI JOIN ${entry_times} USING (order_id)
    WHERE order_date <= DATE '2025-01-15'
)
SELECT * FROM ${customer_analytics}
