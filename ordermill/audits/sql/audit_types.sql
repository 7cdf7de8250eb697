WITH texts (table_name, column_name, row_id, raw_value, longest) AS (
    SELECT 'raw_customers', 'customer_name', customer_id, customer_name, 100 FROM raw_customers
    UNION ALL SELECT 'raw_customers', 'email', customer_id, email, 150 FROM raw_customers
    UNION ALL SELECT 'raw_customers', 'city', customer_id, city, 50 FROM raw_customers
    UNION ALL SELECT 'raw_products', 'product_name', product_id, product_name, 150 FROM raw_products
    UNION ALL SELECT 'raw_products', 'category', product_id, category, 50 FROM raw_products
    UNION ALL SELECT 'raw_orders', 'status', order_id, status, 20 FROM raw_orders
),
unread (table_name, column_name, row_id, raw_value) AS (
    SELECT 'raw_customers', 'registration_date', customer_id, registration_date
    FROM ${read_customers} WHERE registered IS NULL
    UNION ALL
    SELECT 'raw_products', 'unit_price', product_id, unit_price
    FROM ${read_products} WHERE price IS NULL
    UNION ALL
    SELECT 'raw_orders', 'order_date', order_id, order_date FROM ${read_orders} WHERE dated IS NULL
    UNION ALL
    SELECT 'raw_order_items', 'quantity', item_id, quantity FROM ${read_items} WHERE units IS NULL
)
SELECT * EXCLUDE longest, 'too_long' AS problem FROM texts WHERE length(raw_value) > longest
UNION ALL
SELECT *, 'unreadable' FROM unread WHERE raw_value IS NOT NULL
