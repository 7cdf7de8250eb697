WITH exported AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS versions
    FROM (SELECT DISTINCT * FROM raw_orders WHERE order_id IS NOT NULL)
),
compared AS (
    SELECT order_id,
           concat_ws(
               ',',
               if(e.customer_id IS DISTINCT FROM o.customer_id, 'customer_id', NULL),
               if(trim(e.order_date, ' ') IS DISTINCT FROM o.order_date::VARCHAR,
                  'order_date', NULL),
               if(e.status IS DISTINCT FROM o.status, 'status', NULL)
           ) AS differing,
           CASE WHEN versions > 1 THEN 'conflict'
                WHEN o.order_id IS NULL THEN 'new'
                WHEN e.order_id IS NULL THEN if(o.order_date >= DATE '2024-11-01', 'missing', NULL)
                WHEN differing <> '' THEN 'changed' END AS difference
    FROM exported e
    FULL JOIN shop_orders o USING (order_id)
)
SELECT DISTINCT order_id, difference, if(difference = 'changed', differing, NULL) AS changed_columns
FROM compared
WHERE difference IS NOT NULL
