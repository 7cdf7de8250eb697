WITH shop_orders AS (
    SELECT * FROM main.shop_orders WHERE year(order_date) = 2024 AND status <> 'processing'
),
order_items AS (SELECT * FROM main.order_items WHERE quantity <= 20),
customers AS (SELECT * FROM main.customers WHERE city IS NOT NULL)
SELECT * FROM ${flagged_totals}
