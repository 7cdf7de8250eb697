WITH purchases AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS size
    FROM (SELECT DISTINCT customer_id, product_id FROM ${valid_lines})
    QUALIFY size >= 5
)
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, count(*) AS shared_products,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM purchases a
JOIN purchases b ON a.product_id = b.product_id AND a.customer_id < b.customer_id
GROUP BY customer_a, customer_b, a.size, b.size
HAVING jaccard >= 0.5
