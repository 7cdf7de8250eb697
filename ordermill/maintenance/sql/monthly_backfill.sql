WITH shop_orders AS (SELECT * EXCLUDE last_change_id FROM ${orders_merge_changes}),
touched AS (
    SELECT date_trunc('month', order_date)
    FROM (
        (FROM shop_orders EXCEPT FROM main.shop_orders)
        UNION ALL
        (FROM main.shop_orders EXCEPT FROM shop_orders)
    )
    WHERE order_date IS NOT NULL
)
SELECT order_month, category, count(DISTINCT order_id) AS total_orders,
       CAST(sum(line_total) AS DOUBLE) AS total_revenue, order_month IN (FROM touched) AS rebuilt
FROM ${valid_lines_table}
WHERE order_month IS NOT NULL
GROUP BY order_month, category
