WITH amounts AS (
    SELECT order_id, sum(CAST(quantity AS DECIMAL(19, 0)) * unit_price) AS amount
    FROM order_items
    JOIN products USING (product_id)
    WHERE quantity <= 100
    GROUP BY order_id
)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS order_count,
       count(*) FILTER (status = 'completed') AS completed,
       count(*) FILTER (status = 'shipped') AS shipped,
       count(*) FILTER (status = 'processing') AS processing,
       count(*) FILTER (status = 'cancelled') AS cancelled,
       cancelled / order_count AS cancellation_rate,
       CAST(coalesce(sum(amount) FILTER (status = 'cancelled'), 0) AS DOUBLE) AS cancelled_value,
       CAST(coalesce(sum(amount) FILTER (status = 'processing'), 0) AS DOUBLE) AS processing_value
FROM shop_orders
LEFT JOIN amounts USING (order_id)
GROUP BY order_month
