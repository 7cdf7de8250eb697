-- The orders dated after the last successful run.
SELECT *
FROM main.shop_orders
WHERE order_date > (
    SELECT coalesce(max(start_time), TIMESTAMP '2000-01-01')
    FROM etl_metadata
    WHERE status = 'success'
)
