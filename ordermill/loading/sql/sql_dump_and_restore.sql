-- Each row's values, and the positions of those that are quoted.
WITH stored (table_name, row_id, texts, quoted) AS (
    SELECT 'customers', customer_id,
           [customer_name, email, city, CAST(registration_date AS VARCHAR)], [1, 2, 3, 4]
    FROM customers
    UNION ALL
    SELECT 'products', product_id, [product_name, category, CAST(unit_price AS VARCHAR)], [1, 2]
    FROM products
    UNION ALL
    SELECT 'shop_orders', order_id,
           [CAST(customer_id AS VARCHAR), CAST(order_date AS VARCHAR), status], [2, 3]
    FROM shop_orders
    UNION ALL
    SELECT 'order_items', item_id, CAST([order_id, product_id, quantity] AS VARCHAR[]), []
    FROM order_items
)
SELECT table_name, row_id,
       '(' || row_id || ', ' || array_to_string(
           [
               coalesce(if(n IN quoted, '''' || replace(text, '''', '''''') || '''', text), 'NULL')
               FOR text, n IN texts
           ],
           ', '
       ) || ')' AS row_literal
FROM stored
