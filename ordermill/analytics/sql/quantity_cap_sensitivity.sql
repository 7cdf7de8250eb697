WITH caps (quantity_max) AS (VALUES (5), (20), (100), (500), (1000)),
buyers AS (
    SELECT quantity_max, customer_id, count(*) AS lines, count(DISTINCT order_id) AS orders,
           sum(CAST(quantity AS DECIMAL(19, 0)) * unit_price) AS revenue,
           revenue > avg(revenue) OVER cap + 3 * stddev_samp(revenue) OVER cap AS is_outlier
    FROM order_items
    JOIN shop_orders USING (order_id)
    JOIN products USING (product_id)
    JOIN caps ON quantity <= quantity_max
    WHERE status <> 'cancelled'
    GROUP BY quantity_max, customer_id
    WINDOW cap AS (PARTITION BY quantity_max)
)
SELECT quantity_max, CAST(coalesce(sum(lines), 0) AS BIGINT) AS line_count,
       CAST(coalesce(sum(orders), 0) AS BIGINT) AS total_orders, count(customer_id) AS buyer_count,
       CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS total_revenue,
       count(*) FILTER (is_outlier) AS outlier_count
FROM caps
LEFT JOIN buyers USING (quantity_max)
GROUP BY quantity_max
