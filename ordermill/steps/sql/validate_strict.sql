WITH summary AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id) AS copy FROM ${customer_analytics}
),
checks (check_name) AS (VALUES ('No Nulls'), ('Revenue > 0'), ('Unique IDs'), ('Orders > 0')),
judged AS (
    SELECT check_name, customer_id,
           CASE check_name
               WHEN 'No Nulls' THEN customer_name IS NULL
               WHEN 'Revenue > 0' THEN total_revenue <= 0
               WHEN 'Unique IDs' THEN copy > 1
               ELSE total_orders <= 0
           END AS violates
    FROM checks
    LEFT JOIN summary ON true
)
SELECT check_name, count(customer_id) AS rows_checked,
       count(customer_id) FILTER (violates) AS violations,
       min(customer_id) FILTER (violates) AS first_id, violations = 0 AS passed
FROM judged
GROUP BY check_name
