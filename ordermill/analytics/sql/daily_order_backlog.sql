WITH worth AS (
    SELECT order_id, sum(CAST(quantity AS DECIMAL(19, 0)) * unit_price) AS amount
    FROM order_items
    JOIN products USING (product_id)
    WHERE quantity <= 100
    GROUP BY order_id
),
first_changes AS (
    SELECT order_id, CAST(min(changed_at) AS DATE) AS logged FROM order_changes GROUP BY order_id
),
stays AS (
    SELECT order_id, CAST(valid_from AS DATE) AS came, CAST(valid_to AS DATE) AS went
    FROM ${order_status_history}
    WHERE status = 'processing'
    UNION ALL
    SELECT order_id, least(order_date, logged), logged
    FROM shop_orders
    ANTI JOIN ${entry_times} USING (order_id)
    LEFT JOIN first_changes USING (order_id)
    WHERE status = 'processing'
),
span AS (
    SELECT min(least(came, went)) AS first_day,
           greatest(max(came), max(went), (SELECT max(changed_at) FROM order_changes)) AS last_day
    FROM stays
),
days AS (
    SELECT CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
    FROM span
),
standing AS (
    SELECT *, if(came <= day, 1, 0) - if(went <= day, 1, 0) AS is_open
    FROM days
    JOIN stays ON least(came, went) <= day
    LEFT JOIN worth USING (order_id)
)
SELECT day, count(*) FILTER (came = day) AS opened, count(*) FILTER (went = day) AS closed,
       CAST(sum(is_open) AS BIGINT) AS open_orders,
       CAST(coalesce(sum(is_open * amount), 0) AS DOUBLE) AS open_value
FROM standing
GROUP BY day
