WITH customers AS (
    SELECT customer_id, customer_name FROM ${screened_customers} WHERE outcome = 'loaded'
),
products AS (
    SELECT product_id, category, price AS unit_price
    FROM ${screened_products}
    WHERE outcome = 'loaded'
),
shop_orders AS (
    SELECT order_id, customer_id, dated AS order_date, status
    FROM ${screened_orders}
    WHERE outcome = 'loaded'
),
order_items AS (
    SELECT item_id, order_id, product_id, units AS quantity
    FROM ${screened_items}
    WHERE outcome = 'loaded'
)
SELECT * FROM ${customer_analytics}
