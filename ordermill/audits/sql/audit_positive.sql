SELECT 'raw_products' AS table_name, 'unit_price' AS column_name, product_id AS row_id,
       unit_price AS raw_value
FROM ${read_products}
WHERE price <= 0
UNION ALL
SELECT 'raw_order_items', 'quantity', item_id, quantity FROM ${read_items} WHERE units <= 0
