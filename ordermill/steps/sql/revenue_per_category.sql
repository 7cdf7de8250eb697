SELECT customer_id, category, CAST(sum(line_total) AS DOUBLE) AS category_revenue
FROM ${valid_lines}
GROUP BY ALL
