WITH screened AS (
    SELECT 'raw_customers' AS table_name, outcome, copies FROM ${screened_customers}
    UNION ALL SELECT 'raw_products', outcome, copies FROM ${screened_products}
    UNION ALL SELECT 'raw_orders', outcome, copies FROM ${screened_orders}
    UNION ALL SELECT 'raw_order_items', outcome, copies FROM ${screened_items}
)
SELECT table_name, outcome, count(*) AS row_count FROM screened GROUP BY ALL
UNION ALL
SELECT table_name, 'repeat', CAST(sum(copies - 1) AS BIGINT)
FROM screened
WHERE copies > 1
GROUP BY ALL
