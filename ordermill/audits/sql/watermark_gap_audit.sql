WITH runs AS (
    SELECT start_time,
           lag(start_time, 1, TIMESTAMP '2000-01-01') OVER (ORDER BY start_time) AS watermark
    FROM (SELECT DISTINCT start_time FROM etl_metadata WHERE status = 'success')
),
loads AS (
    SELECT order_id, entered_at, order_date, count(start_time) AS times_loaded
    FROM shop_orders
    JOIN ${entry_times} USING (order_id)
    LEFT JOIN runs ON start_time >= entered_at AND watermark < order_date
    GROUP BY ALL
),
sales AS (SELECT order_id, sum(line_total) AS revenue FROM ${valid_lines} GROUP BY order_id)
SELECT order_id, entered_at, times_loaded,
       CASE WHEN times_loaded = 1 THEN 'once'
            WHEN times_loaded > 1 THEN 'repeated'
            WHEN order_date > (SELECT coalesce(max(start_time), TIMESTAMP '2000-01-01') FROM runs)
                THEN 'pending'
            ELSE 'missed' END AS verdict,
       CAST(coalesce(revenue, 0) AS DOUBLE) AS order_revenue
FROM loads
LEFT JOIN sales USING (order_id)
