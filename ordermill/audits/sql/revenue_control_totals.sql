SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       coalesce(reason, 'summarised') AS outcome, count(*) AS line_count,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(CAST(quantity AS DECIMAL(19, 0)) * unit_price) AS DOUBLE) AS amount
FROM order_items
LEFT JOIN shop_orders USING (order_id)
LEFT JOIN products USING (product_id)
LEFT JOIN (SELECT item_id, reason FROM ${excluded_lines}) USING (item_id)
GROUP BY ALL
