WITH summary AS (SELECT * FROM ${buyer_figures} JOIN customers USING (customer_id)),
checks (check_name) AS (
    VALUES ('Revenue_Positive'), ('Name_Filled'), ('City_Filled'), ('Order_Value_Plausible')
),
judged AS (
    SELECT check_name, customer_id,
           CASE check_name
               WHEN 'Revenue_Positive' THEN revenue > 0
               WHEN 'Name_Filled' THEN regexp_matches(customer_name, '[^ ]')
               WHEN 'City_Filled' THEN regexp_matches(city, '[^ ]')
               ELSE revenue <= 2000 * total_orders
           END IS NOT TRUE AS violates
    FROM checks
    LEFT JOIN summary ON true
)
SELECT check_name, count(customer_id) AS rows_checked,
       count(customer_id) FILTER (violates) AS violations,
       min(customer_id) FILTER (violates) AS first_customer_id, violations = 0 AS passed
FROM judged
GROUP BY check_name
