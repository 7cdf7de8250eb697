WITH sales AS (
    SELECT product_id, count(item_id) AS lines, coalesce(sum(line_total), 0) AS amount
    FROM products
    LEFT JOIN ${valid_lines} USING (product_id)
    GROUP BY product_id
),
ranked AS (
    SELECT *, row_number() OVER ranking AS revenue_rank, sum(amount) OVER ranking AS running,
           sum(amount) OVER () AS everything
    FROM sales
    WINDOW ranking AS (ORDER BY amount DESC, product_id)
)
SELECT product_id, CAST(amount AS DOUBLE) AS total_revenue, revenue_rank,
       running / nullif(everything, 0) AS cumulative_share,
       CASE WHEN lines = 0 THEN 'unsold'
            WHEN running - amount < 0.80 * everything THEN 'A'
            WHEN running - amount < 0.95 * everything THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
