WITH all_customers AS (
    SELECT city, false AS in_drop FROM customers UNION ALL SELECT city, true FROM raw_customers
),
all_products AS (
    SELECT category, unit_price, false AS in_drop FROM products
    UNION ALL SELECT category, price, true FROM ${read_products}
),
all_orders AS (
    SELECT order_date, status, false AS in_drop FROM shop_orders
    UNION ALL SELECT dated, status, true FROM ${read_orders}
),
all_items AS (
    SELECT quantity, false AS in_drop FROM order_items
    UNION ALL SELECT units, true FROM ${read_items}
),
banded (table_name, column_name, band, in_drop) AS (
    SELECT 'raw_customers', 'city', nullif(lower(trim(city, ' ')), ''), in_drop FROM all_customers
    UNION ALL
    SELECT 'raw_products', 'category', nullif(lower(trim(category, ' ')), ''), in_drop
    FROM all_products
    UNION ALL
    SELECT 'raw_products', 'unit_price',
           if(unit_price < 1, 0, length(bin(CAST(floor(unit_price) AS BIGINT)))), in_drop
    FROM all_products
    UNION ALL
    SELECT 'raw_orders', 'order_date', dayname(order_date), in_drop FROM all_orders
    UNION ALL
    SELECT 'raw_orders', 'status', nullif(lower(trim(status, ' ')), ''), in_drop FROM all_orders
    UNION ALL
    SELECT 'raw_order_items', 'quantity', if(quantity < 1, 0, length(bin(quantity))), in_drop
    FROM all_items
),
shares AS (
    SELECT table_name, column_name,
           count(*) FILTER (NOT in_drop) AS old_rows, count(*) FILTER (in_drop) AS new_rows,
           (old_rows + 0.5) / sum(old_rows + 0.5) OVER compared AS q,
           (new_rows + 0.5) / sum(new_rows + 0.5) OVER compared AS p
    FROM banded
    GROUP BY table_name, column_name, band
    WINDOW compared AS (PARTITION BY table_name, column_name)
)
SELECT table_name, column_name, CAST(sum(old_rows) AS BIGINT) AS stored_rows,
       CAST(sum(new_rows) AS BIGINT) AS drop_rows,
       round(sum((p - q) * ln(p / q)), 6) AS stability_index,
       sum((p - q) * ln(p / q)) >= 0.1 AS drifted
FROM shares
GROUP BY table_name, column_name
