WITH offers AS (
    SELECT product_id, min(price) AS price
    FROM ${read_products}
    WHERE price > 0
    GROUP BY product_id
    HAVING count(DISTINCT price) = 1
),
restated AS (
    WITH products AS (
        SELECT product_id, category, coalesce(price, unit_price) AS unit_price
        FROM main.products
        LEFT JOIN offers USING (product_id)
    )
    FROM ${buyer_figures}
)
SELECT customer_id, stated.total_revenue AS old_revenue, restated.total_revenue AS new_revenue,
       stated.top_category AS old_top_category, restated.top_category AS new_top_category
FROM ${buyer_figures} AS stated
JOIN restated USING (customer_id)
WHERE customer_id IN (
    SELECT customer_id FROM ${valid_lines} JOIN offers USING (product_id) WHERE price <> unit_price
)
