WITH filled AS (
    SELECT 'raw_customers' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE city))
    FROM raw_customers
    UNION ALL BY NAME
    SELECT 'raw_products' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_products
    UNION ALL BY NAME
    SELECT 'raw_orders' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_orders
    UNION ALL BY NAME
    SELECT 'raw_order_items' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM raw_order_items
)
SELECT table_name, name AS column_name, row_count, row_count - value AS null_count,
       row_count = value AS passed
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count)))
