WITH sums AS (
    SELECT customer_id, coalesce(sum(CAST(units AS DECIMAL(19, 0)) * price), 0) AS revenue
    FROM ${read_items}
    JOIN raw_orders USING (order_id)
    JOIN ${read_products} USING (product_id)
    WHERE units <= 100 AND status IS DISTINCT FROM 'cancelled'
    GROUP BY customer_id
),
counts AS (
    SELECT count(*) AS rows_checked, count(*) - count(customer_name) AS "No Nulls",
           count(*) FILTER (revenue <= 0) AS "Revenue > 0",
           count(*) - count(DISTINCT customer_id) AS "Unique IDs"
    FROM sums
    JOIN raw_customers USING (customer_id)
)
SELECT check_name, rows_checked, violations, violations = 0 AS passed,
       max(violations) OVER () = 0 AS published
FROM counts UNPIVOT (violations FOR check_name IN ("No Nulls", "Revenue > 0", "Unique IDs"))
