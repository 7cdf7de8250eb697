-- Orders, units and revenue of every product that sold.
SELECT product_id, product_name, products.category, count(DISTINCT order_id) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(line_total) AS DOUBLE) AS total_revenue
FROM ${valid_lines}
JOIN products USING (product_id)
GROUP BY ALL
