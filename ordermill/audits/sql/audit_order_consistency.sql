WITH problems (order_id, problem) AS (
    SELECT order_id, 'no_items' FROM shop_orders ANTI JOIN order_items USING (order_id)
    UNION ALL
    SELECT order_id, 'all_over_cap' FROM order_items GROUP BY ALL HAVING bool_and(quantity > 100)
    UNION ALL
    SELECT order_id, 'before_registration'
    FROM shop_orders JOIN customers USING (customer_id)
    WHERE order_date < registration_date
    UNION ALL
    SELECT order_id, 'before_first_watermark' FROM shop_orders WHERE order_date <= DATE '2000-01-01'
    UNION ALL
    SELECT order_id, 'future_dated' FROM shop_orders WHERE order_date > DATE '2024-12-31'
)
SELECT order_id, problem, customer_id, order_date
FROM problems
JOIN shop_orders USING (order_id)
