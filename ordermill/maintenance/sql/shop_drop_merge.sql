WITH merged_customers AS (SELECT customer_id, customer_name FROM ${customers_upsert}),
new_products AS (SELECT product_id, price FROM ${screened_products} WHERE outcome = 'loaded'),
merged_products AS (
    FROM new_products
    UNION ALL
    SELECT product_id, unit_price FROM products ANTI JOIN new_products USING (product_id)
),
-- A row that is an orphan within the drop may find its parent among the stored rows.
new_orders AS (
    SELECT order_id, customer_id, status
    FROM ${screened_orders}
    SEMI JOIN merged_customers USING (customer_id)
    WHERE outcome IN ('loaded', 'orphan')
),
merged_orders AS (
    FROM new_orders
    UNION ALL
    SELECT order_id, customer_id, status FROM shop_orders ANTI JOIN new_orders USING (order_id)
),
new_items AS (
    SELECT item_id, order_id, product_id, units
    FROM ${screened_items}
    SEMI JOIN merged_orders USING (order_id)
    SEMI JOIN merged_products USING (product_id)
    WHERE outcome IN ('loaded', 'orphan')
),
merged_items AS (FROM new_items UNION ALL FROM order_items ANTI JOIN new_items USING (item_id))
SELECT customer_id, customer_name, count(DISTINCT order_id) AS total_orders,
       CAST(sum(CAST(units AS DECIMAL(19, 0)) * price) AS DOUBLE) AS total_revenue
FROM merged_items
JOIN merged_orders USING (order_id)
JOIN merged_products USING (product_id)
JOIN merged_customers USING (customer_id)
WHERE units <= 100 AND status <> 'cancelled'
GROUP BY ALL
