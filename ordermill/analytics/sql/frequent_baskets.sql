WITH RECURSIVE baskets AS (SELECT DISTINCT order_id, product_id FROM ${valid_lines}),
occurrences AS (
    SELECT order_id, [product_id] AS members, count(*) OVER (PARTITION BY product_id) AS orders
    FROM baskets
    QUALIFY orders >= 10
    UNION ALL
    SELECT order_id, list_append(members, product_id),
           count(*) OVER (PARTITION BY members, product_id) AS together
    FROM occurrences
    JOIN baskets USING (order_id)
    WHERE product_id > members[-1]
    QUALIFY together >= 10
)
SELECT DISTINCT array_to_string(members, ',') AS product_ids,
       CAST(len(members) AS INTEGER) AS set_size, orders AS order_count,
       orders / (SELECT count(DISTINCT order_id) FROM baskets) AS support
FROM occurrences
WHERE len(members) >= 3
