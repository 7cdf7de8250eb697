WITH sales AS (
    SELECT order_month, category, product_id, sum(quantity) AS units, sum(line_total) AS amount
    FROM ${valid_lines_table}
    GROUP BY ALL
)
SELECT order_month, sales.category,
       CAST(row_number() OVER (rivals ORDER BY amount DESC, product_id) AS INTEGER) AS product_rank,
       product_id, product_name, CAST(units AS BIGINT) AS total_quantity,
       CAST(amount AS DOUBLE) AS total_revenue,
       amount / nullif(sum(amount) OVER rivals, 0) AS revenue_share
FROM sales
JOIN products USING (product_id)
WINDOW rivals AS (PARTITION BY order_month, sales.category)
QUALIFY product_rank <= 10
