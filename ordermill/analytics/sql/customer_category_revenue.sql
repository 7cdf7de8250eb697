WITH categories AS (
    SELECT customer_id, category, sum(line_total) AS revenue,
           count(DISTINCT order_id) AS category_orders
    FROM ${valid_lines}
    GROUP BY ALL
)
SELECT customer_id, category, CAST(revenue AS DOUBLE) AS category_revenue, category_orders,
       CAST(row_number() OVER (customer ORDER BY revenue DESC, category) AS INTEGER)
           AS category_rank,
       revenue / nullif(sum(revenue) OVER customer, 0) AS revenue_share
FROM categories
WINDOW customer AS (PARTITION BY customer_id)
